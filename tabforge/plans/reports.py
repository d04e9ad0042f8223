"""Report jobs: several analyses of the current labelled table gathered into one long table.

Every part is the regular job's DataFrame; a part is turned into rows of (section, item, metric,
value) by exploding its value columns, and the parts are unioned.  Each part is an aggregate, so
the report is small whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.plans import evidence, exploration, profiling

REPORT_SCHEMA = "section string, item string, metric string, value string"


def as_report(df: DataFrame, section: str, keys: Sequence[str]) -> DataFrame:
    """Long rows (section, item = the key values joined by '|', metric, value as text)."""
    values = [c for c in df.columns if c not in keys]
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]) if keys else F.lit("")
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("value")) for c in values])
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(pairs).alias("_p")) \
        .select("section", "item", "_p.metric", "_p.value")


def amount_report(spark: SparkSession, base: str) -> DataFrame:
    """Per amenity amount: distribution by label before the zero fill (summary, box plot,
    histogram), spending-level rates, the U test and the zero split, in one table."""
    amounts = set(exploration.AMOUNTS)
    summary = profiling.describe_by_label(spark, base).where(F.col("column_name").isin(*amounts))
    box = exploration.box_stats(spark, base).where(F.col("column_name").isin(*amounts))
    hist = exploration.histogram_by_label(spark, base).where(F.col("column_name").isin(*amounts))
    parts = [
        as_report(summary, "summary_by_label", ["column_name", "Transported"]),
        as_report(box, "box_by_label", ["column_name", "Transported"]),
        as_report(hist, "histogram_by_label", ["column_name", "Transported", "bin"]),
        as_report(exploration.spending_levels(spark, base), "spending_levels", ["column_name", "level"]),
        as_report(evidence.mann_whitney_by_label(spark, base), "mann_whitney", ["column_name"]),
        as_report(exploration.zero_split(spark, base), "zero_split", ["column_name"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eda_report(spark: SparkSession, base: str) -> DataFrame:
    """The exploration flow in one table: profile and gaps, per-feature outcome rates, the
    feature screen, spending analysis, group and family findings."""
    parts = [
        as_report(profiling.table_profile(spark, base), "profile", ["column_name"]),
        as_report(profiling.null_counts(spark, base), "missing", ["column_name"]),
        as_report(profiling.describe_numeric(spark, base), "numeric_summary", ["column_name"]),
        as_report(profiling.describe_text(spark, base), "text_summary", ["column_name"]),
        as_report(exploration.rate_by_category(spark, base), "outcome_rates", ["column_name", "value"]),
        as_report(evidence.feature_screen(spark, base), "feature_screen", ["feature"]),
        as_report(evidence.t_test_by_label(spark, base), "t_tests", ["column_name"]),
        amount_report(spark, base).withColumn("section", F.concat(F.lit("spending/"), F.col("section"))),
        as_report(exploration.group_size_summary(spark, base), "group_sizes", []),
        as_report(exploration.top_groups(spark, base), "top_groups", ["rank"]),
        as_report(exploration.family_rates(spark, base), "families", ["rank"]),
        as_report(exploration.deck_solo_rates(spark, base), "deck_solo_rates", ["deck", "is_solo"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
