from tabforge.plans import evidence, reports


def test_amount_report_carries_its_parts(spark, sf0001):
    rep = reports.amount_report(spark, sf0001)
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert sections == {"summary_by_label", "box_by_label", "histogram_by_label", "spending_levels", "mann_whitney", "zero_split"}
    mw = {r.item: float(r.value) for r in rep.where("section = 'mann_whitney' AND metric = 'u1'").collect()}
    direct = {r.column_name: r.u1 for r in evidence.mann_whitney_by_label(spark, sf0001).collect()}
    assert mw == direct


def test_eda_report_sections(spark, sf0001):
    rep = reports.eda_report(spark, sf0001)
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert {"profile", "missing", "outcome_rates", "feature_screen", "group_sizes", "families"} <= sections
