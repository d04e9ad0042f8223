import pytest
from pyspark.ml import PipelineModel

from tabforge.features.indicator import CabinGroups
from tabforge.features.passenger import LocationFeatures
from tabforge.features.stages import CategoricalImputer, LabelEncoder, NumericImputer, OneHotEncoder, Standardizer
from tabforge.operators.columns import attach_columns, select_columns
from tests.oracle import spark_rows


@pytest.fixture
def small(spark):
    # Hand-made rows, including gaps, NaN and a value unseen at fit.
    rows = [(1, 1.0, "b", True), (2, 2.0, "a", False), (3, 3.0, "b", None), (4, 10.0, "a", True),
            (5, None, None, False), (6, float("nan"), "c", True)]
    return spark.createDataFrame(rows, "id long, x double, k string, f boolean")


def test_numeric_imputer_median_and_nan(small):
    m = NumericImputer(["x"], "median", missing="nan").fit(small.where("id <= 5"))
    got = {r.id: r.x for r in m.transform(small).collect()}
    assert got[5] == 2.5 and got[6] == 2.5 and got[4] == 10.0


def test_all_missing_fails_unless_constant(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, x double")
    with pytest.raises(ValueError):
        NumericImputer(["x"]).fit(df)
    assert NumericImputer(["x"], "constant", fill_value=0.0).fit(df).transform(df).first().x == 0.0


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "k string")
    assert CategoricalImputer(["k"]).fit(df).transform(df).collect()[-1].k == "a"


def test_standardizer_population_std(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, c double")
    m = Standardizer(["x", "c"]).fit(df)
    mean, sd = m.fitted()["stats"]["x"][1:]
    assert mean == pytest.approx(4.0) and sd == pytest.approx(3.535534, abs=1e-6)
    assert {r.c for r in m.transform(df).collect()} == {0.0}


def test_encoders_unseen_and_error(small):
    fit_rows = small.where("id <= 4")
    oh = OneHotEncoder({"k": "K"}).fit(fit_rows).transform(small)
    row6 = oh.where("id = 6").first()
    assert row6.K_a == 0 and row6.K_b == 0
    le = LabelEncoder(["k"], "ignore").fit(fit_rows).transform(small)
    assert {r.id: r.k for r in le.collect()} == {1: 1, 2: 0, 3: 1, 4: 0, 5: None, 6: -1}
    with pytest.raises(Exception):
        LabelEncoder(["k"], "error").fit(fit_rows).transform(small).collect()


def test_fitted_chain_save_load_round_trip(spark, small, tmp_path):
    from pyspark.ml import Pipeline
    model = Pipeline(stages=[NumericImputer(["x"]), OneHotEncoder({"k": "K"}), LabelEncoder(["f"])]).fit(small)
    path = str(tmp_path / "chain")
    model.write().save(path)
    again = PipelineModel.load(path)
    assert spark_rows(again.transform(small)) == spark_rows(model.transform(small))


def test_select_and_attach(small):
    assert select_columns(small, dtype="double").columns == ["x"]
    assert select_columns(small, contains="k").columns == ["k"]
    assert select_columns(small, drop=["f"]).columns == ["id", "x", "k"]
    with pytest.raises(ValueError):
        select_columns(small, required=["nope"])
    back = attach_columns(small.select("id"), small.select("id", "k"), "id")
    assert back.count() == small.count()


def test_read_csv_with_schema(spark, tmp_path):
    from tabforge.sources.csv_files import read_csv
    # Made-up file contents for the test.
    p = tmp_path / "m.csv"
    p.write_text("PassengerId,HomePlanet,CryoSleep,Cabin,Destination,Age,VIP,RoomService,FoodCourt,ShoppingMall,Spa,VRDeck,Name,Transported\n"
                 '0001_01,Europa,False,B/0/P,TRAPPIST-1e,39.0,False,0.0,0.0,0.0,0.0,0.0,"Doe, ""Jo""",False\n'
                 "0002_01,,True,,,,,,,,,,,True\n")
    rows = read_csv(spark, str(p)).orderBy("PassengerId").collect()
    assert rows[0].PassengerId == "0001_01" and rows[0].Name == 'Doe, "Jo"' and rows[0].CryoSleep is False
    assert rows[1].HomePlanet is None and rows[1].Age is None and rows[1].Transported is True


def test_read_csv_sets_bad_lines_aside(spark, tmp_path):
    from tabforge.sources.csv_files import read_csv
    # Made-up file contents for the test; the second line's age is deliberately no number.
    source = tmp_path / "m.csv"
    source.write_text("id,age,name\n1,20.5,a\n2,twenty,b\n3,,c\n4,1.0\n")
    rows = read_csv(spark, str(source), "id string, age double, name string", str(tmp_path / "bad"))
    assert sorted(r.id for r in rows.select("id").collect()) == ["1", "3"]
    bad = {(r.id, r.age, r.line) for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {("2", "twenty", None), ("4", "1.0", "4,1.0")}


def test_first_seen_codes_are_saved_with_the_model(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel
    from tabforge.features.passenger import FirstSeenEncoder
    df = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("b", 4)], "v string, at int")
    model = Pipeline(stages=[FirstSeenEncoder("v", ["at"], "code")]).fit(df)
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert loaded.stages[0].fitted()["table"].startswith(str(tmp_path / "model"))
    new = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("z", 4)], "v string, at int")
    assert [r["code"] for r in loaded.transform(new).orderBy("at").collect()] == [1, 0, 2, 3]


@pytest.mark.parametrize("stage", [LocationFeatures(), CabinGroups()])
def test_cabin_number_is_read_once_a_row(spark, stage):
    df = spark.createDataFrame([(f"B/{i}/P",) for i in range(1, 12)], "Cabin string")
    plan = stage.fit(df).transform(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
