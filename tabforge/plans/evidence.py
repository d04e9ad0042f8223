"""Evidence jobs: which features are associated with the label, by which test, how strongly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import before_first, part
from tabforge.operators import hypothesis as H
from tabforge.plans.sql_common import CURRENT_MANIFEST_CTE
from tabforge.sources.manifest import AMOUNTS, NUMERIC, current_manifest

NOMINAL_FEATURES = ["HomePlanet", "CryoSleep", "Destination", "VIP", "deck", "side"]


def _nominal():
    return {"HomePlanet": F.col("HomePlanet"), "CryoSleep": F.col("CryoSleep"),
            "Destination": F.col("Destination"), "VIP": F.col("VIP"),
            "deck": before_first("Cabin", "/"), "side": part("Cabin", 3)}


def chi_square_independence(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test of the label against each nominal feature, cabin deck and side."""
    cur = current_manifest(spark, base, ["HomePlanet", "CryoSleep", "Destination", "VIP", "Cabin", "Transported"])
    return H.chi_square(cur, _nominal(), "Transported")


def t_test_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Pooled t-test of Age and each amount between transported and not transported passengers."""
    return H.t_test(current_manifest(spark, base, NUMERIC + ["Transported"]), NUMERIC, "Transported")


def mann_whitney_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Mann-Whitney U test of each amount between the two label groups."""
    return H.mann_whitney(current_manifest(spark, base, AMOUNTS + ["Transported"]), AMOUNTS, "Transported")


def point_biserial(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of the 0/1 label with Age and each amount, with a two-sided p-value."""
    return H.point_biserial(current_manifest(spark, base, NUMERIC + ["Transported"]), NUMERIC, "Transported")


def feature_screen(spark: SparkSession, base: str) -> DataFrame:
    """Every feature ranked by its association with the label (chi-square or point-biserial)."""
    cur = current_manifest(spark, base, ["HomePlanet", "CryoSleep", "Destination", "VIP", "Cabin"] + NUMERIC + ["Transported"])
    chi = H.chi_square(cur, _nominal(), "Transported").select(
        "feature", F.lit("chi_square").alias("test"), "statistic", F.col("dof").cast("bigint").alias("dof"), "p_value")
    pb = H.point_biserial(cur, NUMERIC, "Transported").select(
        F.col("column_name").alias("feature"), F.lit("point_biserial").alias("test"), F.col("r").alias("statistic"),
        (F.col("n") - 2).cast("bigint").alias("dof"), "p_value")
    both = chi.unionByName(pb)
    return both.withColumn("rank", F.row_number().over(
        Window.orderBy(F.asc_nulls_last("p_value"), F.asc("feature"))).cast("int"))


_NOMINAL_SQL = [("HomePlanet", "HomePlanet"), ("CryoSleep", "CAST(CryoSleep AS VARCHAR)"),
                ("Destination", "Destination"), ("VIP", "CAST(VIP AS VARCHAR)"),
                ("deck", "split_part(Cabin, '/', 1)"), ("side", "string_split(Cabin, '/')[3]")]

# Chi-square statistics (statistic, dof, table size) of each nominal feature against the label.
CHI_SQUARE_STATISTICS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
l AS ({" UNION ALL ".join(f"SELECT '{n}' AS feature, {e} AS value, Transported FROM cur" for n, e in _NOMINAL_SQL)}),
c AS (SELECT feature, value, count_if(Transported) AS o1, count_if(NOT Transported) AS o0 FROM l
      WHERE value IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, o1 + o0 AS r, sum(o1) OVER (PARTITION BY feature) AS c1, sum(o0) OVER (PARTITION BY feature) AS c0,
             count(*) OVER (PARTITION BY feature) AS k FROM c),
e AS (SELECT *, c1 + c0 AS n, k - 1 AS dof, r * c1 / (c1 + c0) AS e1, r * c0 / (c1 + c0) AS e0 FROM t)
SELECT feature, CAST(n AS BIGINT) AS n, CAST(k AS INT) AS categories,
       sum(pow(abs(o1 - e1) - CASE WHEN dof = 1 THEN least(0.5, abs(o1 - e1)) ELSE 0 END, 2) / e1
         + pow(abs(o0 - e0) - CASE WHEN dof = 1 THEN least(0.5, abs(o0 - e0)) ELSE 0 END, 2) / e0) AS statistic,
       CAST(dof AS INT) AS dof
FROM e GROUP BY feature, n, k, dof
"""

# t statistics of Age and the amounts between the label groups.
T_TEST_STATISTICS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
{" UNION ALL ".join(f'''SELECT '{c}' AS column_name, n1, n0, m1 AS mean1, m0 AS mean0,
  CASE WHEN n1 >= 2 AND n0 >= 2 AND sp2 > 0 THEN (m1 - m0) / sqrt(sp2 * (1.0 / n1 + 1.0 / n0)) END AS t,
  CAST(n1 + n0 - 2 AS BIGINT) AS dof FROM (
  SELECT *, ((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2) AS sp2 FROM (
  SELECT count(CASE WHEN Transported THEN x END) AS n1, count(CASE WHEN NOT Transported THEN x END) AS n0,
         avg(CASE WHEN Transported THEN x END) AS m1, avg(CASE WHEN NOT Transported THEN x END) AS m0,
         var_samp(CASE WHEN Transported THEN x END) AS v1, var_samp(CASE WHEN NOT Transported THEN x END) AS v0
  FROM (SELECT CASE WHEN isfinite({c}) THEN {c} END AS x, Transported FROM cur)))''' for c in NUMERIC)}
"""

# Point-biserial correlations (missing as 0, infinite rows dropped).
POINT_BISERIAL_STATISTICS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
{" UNION ALL ".join(f'''SELECT '{c}' AS column_name, count(*) AS n,
  CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
  FROM (SELECT CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS x, CAST(Transported AS INT) * 1.0 AS y FROM cur)
  WHERE isfinite(x)''' for c in NUMERIC)}
"""

# Mann-Whitney U and z of each amount (missing as 0), from average ranks.
MANN_WHITNEY_STATISTICS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS x, Transported FROM cur" for c in AMOUNTS)}),
r AS (SELECT column_name, Transported, rank() OVER w + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2.0 AS rk
      FROM l WINDOW w AS (PARTITION BY column_name ORDER BY x)),
ties AS (SELECT column_name, sum(t * t * t - t) AS tt FROM (SELECT column_name, x, count(*) * 1.0 AS t FROM l GROUP BY 1, 2) GROUP BY 1),
s AS (SELECT column_name, count_if(Transported) * 1.0 AS n1, count_if(NOT Transported) * 1.0 AS n0,
             sum(CASE WHEN Transported THEN rk ELSE 0 END) AS r1 FROM r GROUP BY 1),
u AS (SELECT s.*, r1 - n1 * (n1 + 1) / 2 AS u1,
             n1 * n0 / 12.0 * ((n1 + n0 + 1) - tt / ((n1 + n0) * (n1 + n0 - 1))) AS var FROM s JOIN ties USING (column_name))
SELECT column_name, CAST(n1 AS BIGINT) AS n1, CAST(n0 AS BIGINT) AS n0, u1,
       CASE WHEN var > 0 THEN (greatest(u1, n1 * n0 - u1) - n1 * n0 / 2.0 - 0.5) / sqrt(var) END AS z FROM u
"""
