"""Exploration jobs: outcome rates and group findings over the current labelled manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import before_first, finite, last_token, no_nan, part
from tabforge.operators import distributions as D
from tabforge.operators import rates as R
from tabforge.operators.fitting import collect_stats
from tabforge.operators.groups import with_group_size
from tabforge.plans.sql_common import CURRENT_MANIFEST_CTE, CURRENT_SCORING_CTE
from tabforge.sources.manifest import AMOUNTS, NUMERIC, both_tables, current_manifest, current_scoring
from tabforge.operators.profile import wide_to_long


def deck_solo_rates(spark: SparkSession, base: str) -> DataFrame:
    """Outcome rate and mean median-imputed age by cabin deck, for solo and group travellers.

    A missing cabin counts as deck 'Unknown'; a missing (or NaN) age takes the median age of
    the current labelled passengers; a passenger is solo when no other current passenger shares
    the group part of the id.
    """
    cur = current_manifest(spark, base, ["PassengerId", "Cabin", "Age", "Transported"])
    med = collect_stats(cur, {"m": F.median(no_nan("Age"))})["m"]
    feats = with_group_size(
        cur.select(
            "PassengerId",
            before_first(F.coalesce(F.col("Cabin"), F.lit("Unknown/0/Unknown")), "/").alias("deck"),
            F.coalesce(no_nan("Age"), F.lit(med).cast("double")).alias("age"),
            F.col("Transported").cast("int").alias("y"),
        ),
        before_first("PassengerId", "_"),
    )
    return feats.groupBy("deck", (F.col("group_size") == 1).alias("is_solo")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("age").alias("mean_age"),
        F.avg("y").cast("double").alias("outcome_rate"),
    )


DECK_SOLO_RATES_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
m AS (SELECT median(Age) AS med FROM cur WHERE Age IS NOT NULL AND NOT isnan(Age)),
f AS (
  SELECT split_part(coalesce(Cabin, 'Unknown/0/Unknown'), '/', 1) AS deck,
         CASE WHEN Age IS NULL OR isnan(Age) THEN m.med ELSE Age END AS age,
         count(*) OVER (PARTITION BY split_part(PassengerId, '_', 1)) AS group_size,
         CAST(Transported AS INT) AS y
  FROM cur, m)
SELECT deck, group_size = 1 AS is_solo, count(*) AS n, avg(age) AS mean_age, avg(y) AS outcome_rate
FROM f GROUP BY 1, 2
"""


LEVELS = ["Very Low", "Low", "Medium", "High", "Very High"]


def nominal_groupings() -> dict:
    return {
        "HomePlanet": F.col("HomePlanet"), "CryoSleep": F.col("CryoSleep"),
        "Destination": F.col("Destination"), "VIP": F.col("VIP"),
        "deck": before_first("Cabin", "/"), "side": part("Cabin", 3),
    }


def rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Outcome rate and size per value of each nominal column and of cabin deck and side."""
    cur = current_manifest(spark, base, ["HomePlanet", "CryoSleep", "Destination", "VIP", "Cabin", "Transported"])
    return R.rate_by_columns(cur, nominal_groupings(), "Transported")


def crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Zero-filled HomePlanet x Destination counts with row percentages."""
    cur = current_manifest(spark, base, ["HomePlanet", "Destination"])
    return R.crosstab(cur, "HomePlanet", "Destination")


def zero_split(spark: SparkSession, base: str) -> DataFrame:
    """Per amount: non-spenders, their share, and the outcome rate of non-spenders vs spenders."""
    cur = current_manifest(spark, base, AMOUNTS + ["Transported"])
    y = F.col("Transported").cast("int")
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in AMOUNTS:
        x = F.coalesce(no_nan(c), F.lit(0.0))
        aggs += [F.count_if(x == 0).alias(f"{c}__zero_count"),
                 F.avg(F.when(x == 0, y)).alias(f"{c}__rate_zero"),
                 F.avg(F.when(x > 0, y)).alias(f"{c}__rate_positive")]
    long = wide_to_long(cur.agg(*aggs), AMOUNTS, {"zero_count": "bigint", "rate_zero": "double",
                                                   "rate_positive": "double"}, keep=["__n"])
    return long.select("column_name", "zero_count", (F.col("zero_count") * 100.0 / F.col("__n")).alias("zero_percent"),
                       "rate_zero", "rate_positive")


def spending_levels(spark: SparkSession, base: str) -> DataFrame:
    """Outcome rate per spending level; levels cut at quintiles of positive amounts, zeros lowest."""
    cur = current_manifest(spark, base, AMOUNTS + ["Transported"])
    filled = {c: F.coalesce(no_nan(c), F.lit(0.0)) for c in AMOUNTS}
    probs = F.array(*[F.lit(p) for p in (0.2, 0.4, 0.6, 0.8, 1.0)])
    edges = collect_stats(cur, {c: F.percentile(F.when(finite(filled[c]) > 0, filled[c]), probs) for c in AMOUNTS})
    items = []
    for c in AMOUNTS:
        x = filled[c]
        e = edges[c]
        lvl = F.when(x == 0, F.lit(LEVELS[0]))
        if e:
            for i, edge in enumerate(e):
                lvl = lvl.when((x > 0) & (x <= F.lit(edge)), F.lit(LEVELS[i]))
        lvl = F.when(finite(x).isNotNull() & (x >= 0), lvl)
        items.append(F.struct(F.lit(c).alias("column_name"), lvl.alias("level")))
    long = cur.select(F.explode(F.array(*items)).alias("_r"), F.col("Transported").cast("int").alias("y")) \
        .select("_r.*", "y").where(F.col("level").isNotNull())
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("rate"))


def top_groups(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest travel groups with outcome rates to 3 places."""
    cur = current_manifest(spark, base, ["PassengerId", "Transported"])
    g = R.rate_by(cur, [before_first("PassengerId", "_").alias("group_id")], "Transported", "size", "rate")
    g = g.select("group_id", "size", F.round("rate", 3).alias("rate"))
    out = R.top_k(g, 10, [F.desc("size"), F.asc("group_id")])
    return out.select("rank", "group_id", "size", "rate")


def duplicate_names(spark: SparkSession, base: str) -> DataFrame:
    """Names held by more than one current passenger."""
    cur = current_manifest(spark, base, ["Name"])
    return cur.where(F.col("Name").isNotNull()).groupBy("Name").agg(F.count(F.lit(1)).alias("count")) \
        .where(F.col("count") > 1)


def family_rates(spark: SparkSession, base: str) -> DataFrame:
    """Outcome rate and size of the twenty largest surname families (size > 1)."""
    cur = current_manifest(spark, base, ["Name", "Transported"])
    fam = R.rate_by(cur.where(last_token("Name").isNotNull()), [last_token("Name").alias("surname")],
                    "Transported", "size", "rate").where(F.col("size") > 1)
    return R.top_k(fam, 20, [F.desc("size"), F.asc("surname")]).select("rank", "surname", "size", "rate")


def group_size_summary(spark: SparkSession, base: str) -> DataFrame:
    """Number of travel groups and the distribution of their sizes."""
    cur = current_manifest(spark, base, ["PassengerId"])
    sizes = cur.groupBy(before_first("PassengerId", "_").alias("g")).agg(F.count(F.lit(1)).alias("size"))
    s = F.col("size")
    q = F.percentile(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = sizes.agg(F.count(F.lit(1)).alias("groups"), F.count_if(s == 1).alias("solo_groups"),
                    F.avg(s).alias("mean"), F.stddev_samp(s).alias("std"), F.min(s).alias("min"),
                    q.alias("q"), F.max(s).alias("max"))
    return out.select("groups", "solo_groups", "mean", "std", F.col("min").cast("bigint").alias("min"),
                      F.get("q", 0).alias("q25"), F.get("q", 1).alias("q50"), F.get("q", 2).alias("q75"),
                      F.col("max").cast("bigint").alias("max"))


def group_size(spark: SparkSession, base: str) -> DataFrame:
    """Travel-group size and solo flag per passenger, counted separately in each table."""
    train = current_manifest(spark, base, ["PassengerId"])
    score = current_scoring(spark, base, ["PassengerId"])
    rows = both_tables(train, score, ["PassengerId"]).withColumn("group_id", before_first("PassengerId", "_"))
    sized = with_group_size(rows, F.struct("is_training", "group_id"), "group_size", "_g")
    return sized.select("PassengerId", "is_training", "group_id", "group_size",
                        F.when(F.col("group_size") == 1, 1).otherwise(0).cast("int").alias("is_solo"))


def histogram_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Counts per label in 50 equal-width bins of Age and each amount."""
    return D.histogram(current_manifest(spark, base, NUMERIC + ["Transported"]), NUMERIC, "Transported", 50)


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of Age and each amount per label."""
    return D.box_stats(current_manifest(spark, base, NUMERIC + ["Transported"]), NUMERIC, "Transported")


def density_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian density of Age and each amount per label on a 100-point grid."""
    return D.density(current_manifest(spark, base, NUMERIC + ["Transported"]), NUMERIC, "Transported", 100)


def _union(parts):
    return " UNION ALL ".join(parts)


# Outcome rate and size per nominal value, deck and side.
RATE_BY_CATEGORY_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
l AS ({_union([f"SELECT '{n}' AS column_name, CAST({e} AS VARCHAR) AS value, Transported FROM cur" for n, e in [
    ("HomePlanet", "HomePlanet"), ("CryoSleep", "CryoSleep"), ("Destination", "Destination"), ("VIP", "VIP"),
    ("deck", "split_part(Cabin, '/', 1)"), ("side", "string_split(Cabin, '/')[3]")]])})
SELECT column_name, value, count(*) AS n, avg(CAST(Transported AS INT)) AS rate
FROM l WHERE value IS NOT NULL GROUP BY 1, 2
"""

# Zero-filled HomePlanet x Destination table with row percentages.
CROSSTAB_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
b AS (SELECT HomePlanet, Destination FROM cur WHERE HomePlanet IS NOT NULL AND Destination IS NOT NULL),
p AS (SELECT h.HomePlanet, d.Destination FROM (SELECT DISTINCT HomePlanet FROM b) h, (SELECT DISTINCT Destination FROM b) d),
c AS (SELECT p.HomePlanet, p.Destination, count(b.HomePlanet) AS count
      FROM p LEFT JOIN b ON p.HomePlanet = b.HomePlanet AND p.Destination = b.Destination GROUP BY 1, 2)
SELECT HomePlanet, Destination, count,
       round(count * 100.0 / sum(count) OVER (PARTITION BY HomePlanet), 2) AS row_percent FROM c
"""

# Non-spenders and outcome rates of non-spenders vs spenders per amount.
ZERO_SPLIT_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
{_union([f'''SELECT '{c}' AS column_name, count_if(x = 0) AS zero_count, count_if(x = 0) * 100.0 / count(*) AS zero_percent,
  avg(CASE WHEN x = 0 THEN y END) AS rate_zero, avg(CASE WHEN x > 0 THEN y END) AS rate_positive
  FROM (SELECT CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS x, CAST(Transported AS INT) AS y FROM cur)''' for c in AMOUNTS])}
"""

# Outcome rate per spending level cut at quintiles of the positive amounts.
SPENDING_LEVELS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
{_union([f'''SELECT '{c}' AS column_name, level, count(*) AS n, avg(y) AS rate FROM (
  SELECT CASE WHEN x = 0 THEN 'Very Low' WHEN x <= e[1] THEN 'Very Low' WHEN x <= e[2] THEN 'Low'
              WHEN x <= e[3] THEN 'Medium' WHEN x <= e[4] THEN 'High' WHEN x <= e[5] THEN 'Very High' END AS level, y
  FROM (SELECT CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS x, CAST(Transported AS INT) AS y FROM cur) v,
       (SELECT quantile_cont(CASE WHEN isfinite(z) AND z > 0 THEN z END, [0.2, 0.4, 0.6, 0.8, 1.0]) AS e
        FROM (SELECT CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS z FROM cur)) q
  WHERE isfinite(x) AND x >= 0) GROUP BY level''' for c in AMOUNTS])}
"""

# The ten largest groups.
TOP_GROUPS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
g AS (SELECT split_part(PassengerId, '_', 1) AS group_id, count(*) AS size,
             round(avg(CAST(Transported AS INT)), 3) AS rate FROM cur GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY size DESC, group_id) AS INT) AS rank, group_id, size, rate
FROM g ORDER BY size DESC, group_id LIMIT 10
"""

# Names held by more than one current passenger.
DUPLICATE_NAMES_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT Name, count(*) AS count FROM cur WHERE Name IS NOT NULL GROUP BY Name HAVING count(*) > 1
"""

# The twenty largest surname families.
FAMILY_RATES_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
s AS (SELECT nullif(regexp_extract(Name, '(\\S+)\\s*$', 1), '') AS surname, Transported FROM cur),
f AS (SELECT surname, count(*) AS size, avg(CAST(Transported AS INT)) AS rate FROM s
      WHERE surname IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY size DESC, surname) AS INT) AS rank, surname, size, rate
FROM f ORDER BY size DESC, surname LIMIT 20
"""

# Number of groups and the distribution of their sizes.
GROUP_SIZE_SUMMARY_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
g AS (SELECT split_part(PassengerId, '_', 1) AS g, count(*) AS size FROM cur GROUP BY 1)
SELECT count(*) AS groups, count_if(size = 1) AS solo_groups, avg(size) AS mean, stddev_samp(size) AS std,
       min(size) AS min, quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50,
       quantile_cont(size, 0.75) AS q75, max(size) AS max FROM g
"""

# Group size and solo flag per passenger of both tables.
GROUP_SIZE_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}, {CURRENT_SCORING_CTE},
b AS (SELECT PassengerId, true AS is_training FROM cur UNION ALL SELECT PassengerId, false FROM cur_s),
g AS (SELECT PassengerId, is_training, split_part(PassengerId, '_', 1) AS group_id FROM b)
SELECT PassengerId, is_training, group_id,
       count(*) OVER (PARTITION BY is_training, group_id) AS group_size,
       CAST(count(*) OVER (PARTITION BY is_training, group_id) = 1 AS INT) AS is_solo FROM g
"""

_FINITE_LONG = _union([f"SELECT '{c}' AS column_name, Transported, {c} AS x FROM cur WHERE isfinite({c})" for c in NUMERIC])

# Counts per label in 50 equal-width bins.
HISTOGRAM_BY_LABEL_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
l AS ({_FINITE_LONG}),
r AS (SELECT column_name, min(x) AS lo, (max(x) - min(x)) / 50.0 AS w FROM l GROUP BY 1),
b AS (SELECT l.column_name, Transported, lo, w,
             CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INT) + 1, 50) END AS bin
      FROM l JOIN r USING (column_name))
SELECT column_name, Transported, CAST(bin AS INT) AS bin, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi,
       count(*) AS count FROM b GROUP BY column_name, Transported, bin, lo, w
"""

# Box-plot numbers per label.
BOX_STATS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
l AS ({_FINITE_LONG}),
q AS (SELECT column_name, Transported, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM l GROUP BY 1, 2)
SELECT q.column_name, q.Transported, n, q1, median, q3, q3 - q1 AS iqr,
       min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS whisker_low,
       max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_high,
       count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM l JOIN q USING (column_name, Transported)
GROUP BY q.column_name, q.Transported, n, q1, median, q3
"""

# Gaussian kernel density per label on a 100-point grid.
DENSITY_BY_LABEL_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
l AS ({_FINITE_LONG}),
s AS (SELECT column_name, Transported, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h,
             min(x) AS mn, max(x) AS mx FROM l GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT column_name, Transported, n, h, point,
             (mn - 2 * h) + point * ((mx - mn + 4 * h) / 99.0) AS gx
      FROM s, range(0, 100) t(point))
SELECT g.column_name, g.Transported, CAST(point AS INT) AS point, gx AS x,
       sum(exp(-0.5 * ((gx - x) / h) * ((gx - x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN l USING (column_name, Transported)
GROUP BY g.column_name, g.Transported, point, gx, n, h
"""
