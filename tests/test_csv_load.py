import pytest

from tabforge.plans import csv_load as cl
from tests.oracle import assert_matches_sql

CASES = [
    ("load_manifest_csv", cl.LOAD_MANIFEST_CSV_SQL),
    ("csv_reject_summary", cl.CSV_REJECT_SUMMARY_SQL),
    ("coerce_numeric", cl.COERCE_NUMERIC_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(getattr(cl, name)(spark, base), sql, base)


def test_hand_made_lines(spark):
    from tabforge.sources.csv_lines import typed_manifest_rows, validate_manifest_lines
    # Made-up lines for the test, including malformed ones.
    good = '0001_01,Earth,False,B/0/P,TRAPPIST-1e,39.0,False,0.0,0.0,0.0,0.0,0.0,"Doe, ""Jo""",True'
    lines = [
        (1, cl.MANIFEST_HEADER),
        (2, good),
        (3, good.replace("39.0", "29,5")),
        (4, good.replace(",True", ",TRUE ")),
        (5, ""),
        (6, good.replace('"Doe, ""Jo"""', '"Doe')),
        (7, good.replace("0001_01", "")),
        (8, good.replace("False,B/0/P", ",B/0/P")),
    ]
    df = spark.createDataFrame([(i, "f", i, t) for i, t in lines], "line_id long, file_name string, line_no long, line string")
    checked = {r.line_id: r.kind for r in validate_manifest_lines(df).collect()}
    assert checked == {1: "header", 2: "good", 3: "bad", 4: "bad", 5: "bad", 6: "bad", 7: "bad", 8: "good"}
    row = typed_manifest_rows(validate_manifest_lines(df)).where("line_id = 2").first()
    assert row.Name == 'Doe, "Jo"' and row.Age == 39.0 and row.Transported is True and row.CryoSleep is False
    row8 = typed_manifest_rows(validate_manifest_lines(df)).where("line_id = 8").first()
    assert row8.CryoSleep is None
