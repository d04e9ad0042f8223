"""Jobs that repair nominal columns: one spelling per category, and gaps filled from travel companions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import before_first, part
from tabforge.plans.sql_common import CURRENT_MANIFEST_CTE, CURRENT_SCORING_CTE
from tabforge.sources.manifest import both_tables, training_and_scoring

SPELLED = ["HomePlanet", "Destination", "deck"]
SHARED = ["HomePlanet", "Destination", "deck", "side"]


def tidy(value: Column) -> Column:
    """Text without outer white space and with single inner blanks; NULL when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(value, "[ \\t\\n\\r\\u00a0]+", " ")), F.lit(""))


def _most_frequent(value: str = "value", n: str = "n") -> Column:
    """The value with the greatest count, ties to the smallest text."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(n)).alias("n"), F.col(value).alias("value"))))["value"]


def clean_categories(spark: SparkSession, base: str) -> DataFrame:
    """Home planet, destination and deck in each category's most frequent training spelling.

    Spellings that differ only in case or white space are one category; one that training never saw
    is written in lower case.
    """
    rows = both_tables(*training_and_scoring(spark, base, ["HomePlanet", "Destination", "Cabin"]),
                       ["PassengerId", "HomePlanet", "Destination", "Cabin"])
    rows = rows.select("PassengerId", "is_training", *[tidy(c).alias(n) for n, c in (
        ("HomePlanet", F.col("HomePlanet")), ("Destination", F.col("Destination")), ("deck", before_first("Cabin", "/")))])
    out = rows
    for c in SPELLED:
        spelling = (rows.where(F.col("is_training") & F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n"))
                    .groupBy(F.lower("value").alias("_category")).agg(_most_frequent().alias("_spelling")))
        out = (out.join(spelling, F.lower(c) == F.col("_category"), "left")
               .withColumn(c, F.coalesce("_spelling", F.lower(c))).drop("_category", "_spelling"))
    return out


def impute_from_group(spark: SparkSession, base: str) -> DataFrame:
    """Missing planet, destination, deck and side from the travel group, else from all training rows.

    ``from_group`` counts the values that companions supplied. Only stored values count, never fills.
    """
    rows = both_tables(*training_and_scoring(spark, base, ["HomePlanet", "Destination", "Cabin"]),
                       ["PassengerId", "HomePlanet", "Destination", "Cabin"])
    rows = rows.select("PassengerId", "is_training", before_first("PassengerId", "_").alias("_group"), "HomePlanet", "Destination",
                       F.nullif(part("Cabin", 1), F.lit("")).alias("deck"), F.nullif(part("Cabin", 3), F.lit("")).alias("side"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in SHARED]))
    counts = (rows.select("is_training", "_group", values.alias("v")).where("v.value is not null")
              .groupBy("is_training", "_group", "v.column", "v.value").agg(F.count("*").alias("n")))
    overall = {r["column"]: r["value"] for r in counts.where("is_training").groupBy("column", "value").agg(F.sum("n").alias("n"))
               .groupBy("column").agg(_most_frequent().alias("value")).collect()}  # one row per column
    modes = counts.groupBy("is_training", "_group").agg(*[
        F.min(F.when(F.col("column") == c, F.struct((-F.col("n")).alias("n"), "value")))["value"].alias(f"_{c}") for c in SHARED])
    filled = [F.coalesce(c, f"_{c}", F.lit(overall.get(c)).cast("string")).alias(c) for c in SHARED]
    helped = sum((F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in SHARED)
    return rows.join(modes, ["is_training", "_group"], "left").select("PassengerId", "is_training", *filled, helped.alias("from_group"))


_BOTH = """a AS (SELECT PassengerId, TRUE AS is_training, HomePlanet, Destination, Cabin FROM cur
      UNION ALL SELECT PassengerId, FALSE, HomePlanet, Destination, Cabin FROM cur_s)"""


def _tidy_sql(value: str) -> str:
    return f"nullif(trim(regexp_replace({value}, '[ \\t\\n\\r\\x{{00a0}}]+', ' ', 'g')), '')"


def _spelling_sql(c: str) -> str:
    return (f"{c}_s AS (SELECT lower({c}) AS k, {c} AS v FROM t WHERE is_training AND {c} IS NOT NULL GROUP BY {c} "
            f"QUALIFY row_number() OVER (PARTITION BY lower({c}) ORDER BY count(*) DESC, {c}) = 1)")


# One spelling per category.
CLEAN_CATEGORIES_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}, {CURRENT_SCORING_CTE}, {_BOTH},
t AS (SELECT PassengerId, is_training, {_tidy_sql("HomePlanet")} AS HomePlanet, {_tidy_sql("Destination")} AS Destination,
             {_tidy_sql("string_split(Cabin, '/')[1]")} AS deck FROM a),
{", ".join(_spelling_sql(c) for c in SPELLED)}
SELECT PassengerId, is_training, {", ".join(f"coalesce({c}_s.v, lower({c})) AS {c}" for c in SPELLED)}
FROM t {" ".join(f"LEFT JOIN {c}_s ON {c}_s.k = lower({c})" for c in SPELLED)}
"""


def _group_mode_sql(c: str) -> str:
    return (f"{c}_g AS (SELECT is_training, grp, {c} AS v FROM t WHERE {c} IS NOT NULL GROUP BY is_training, grp, {c} "
            f"QUALIFY row_number() OVER (PARTITION BY is_training, grp ORDER BY count(*) DESC, {c}) = 1), "
            f"{c}_o AS (SELECT {c} AS v FROM t WHERE is_training AND {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)")


# Gaps filled from the group, then from all training rows.
IMPUTE_FROM_GROUP_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}, {CURRENT_SCORING_CTE}, {_BOTH},
t AS (SELECT PassengerId, is_training, string_split(PassengerId, '_')[1] AS grp, HomePlanet, Destination,
             nullif(string_split(Cabin, '/')[1], '') AS deck, nullif(string_split(Cabin, '/')[3], '') AS side FROM a),
{", ".join(_group_mode_sql(c) for c in SHARED)}
SELECT PassengerId, t.is_training, {", ".join(f"coalesce({c}, {c}_g.v, (SELECT v FROM {c}_o)) AS {c}" for c in SHARED)},
       {" + ".join(f"CAST({c} IS NULL AND {c}_g.v IS NOT NULL AS INT)" for c in SHARED)} AS from_group
FROM t {" ".join(f"LEFT JOIN {c}_g ON {c}_g.is_training = t.is_training AND {c}_g.grp = t.grp" for c in SHARED)}
"""
