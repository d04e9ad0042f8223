"""Feature jobs: per-passenger derived columns, and stages fitted on labelled rows and applied to
labelled and scoring rows alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.features.passenger import AmountFeatures, FirstSeenEncoder, LocationFeatures, MemberFeatures, drop_equal
from tabforge.features.stages import CategoricalImputer, LabelEncoder, NumericImputer, OneHotEncoder, Standardizer
from tabforge.functions.columns import (before_first, first_char, first_nonblank_char, flag, last_token, no_nan,
                                        part, right_closed_bins, row_total, whole_number)
from tabforge.operators.quantiles import exact_quantiles
from tabforge.plans.sql_common import CURRENT_MANIFEST_CTE, CURRENT_SCORING_CTE
from tabforge.sources.manifest import AMOUNTS, NUMERIC, both_tables, current_manifest, current_scoring

# Exploration age groups: right-closed bins over these edges, with these labels.
AGE_BIN_EDGES = [0, 12, 18, 25, 35, 50, 100]
AGE_BIN_LABELS = ["Child", "Teen", "Young Adult", "Adult", "Middle Aged", "Senior"]
MISSING_FLAG_COLUMNS = NUMERIC + ["HomePlanet", "Destination"]


def _both(spark, base, cols):
    """Current labelled and scoring rows; fitting reads the labelled ones several times, so they are kept."""
    return current_manifest(spark, base, cols).cache(), current_scoring(spark, base, cols)


def _stack(model, train, score, out_cols):
    a = model.transform(train).select("PassengerId", F.lit(True).alias("is_training"), *out_cols)
    b = model.transform(score).select("PassengerId", F.lit(False).alias("is_training"), *out_cols)
    return a.unionByName(b)


def name_initials(spark: SparkSession, base: str) -> DataFrame:
    """First letters of name tokens 1 and 2 (single-space split; missing name -> 'Unknown Unknown')."""
    cur = current_manifest(spark, base, ["Name"])
    toks = F.split(F.coalesce(F.col("Name"), F.lit("Unknown Unknown")), " ")
    return cur.select("PassengerId", first_char(F.get(toks, 0)).alias("first_initial"),
                      first_char(F.get(toks, 1)).alias("last_initial"))


def surname_features(spark: SparkSession, base: str) -> DataFrame:
    """Surname (last token), its initial and the name's first letter; missing names stay missing."""
    cur = current_manifest(spark, base, ["Name"])
    s = last_token("Name")
    return cur.select("PassengerId", s.alias("surname"), first_char(s).alias("surname_initial"),
                      first_nonblank_char("Name").alias("name_initial"))


def age_bins(spark: SparkSession, base: str) -> DataFrame:
    """Exploration age groups from fixed right-closed edges."""
    cur = current_manifest(spark, base, ["Age"])
    return cur.select("PassengerId", right_closed_bins(no_nan("Age"), AGE_BIN_EDGES, AGE_BIN_LABELS).alias("age_group"))


def split_cabin(spark: SparkSession, base: str) -> DataFrame:
    """Deck, whole-number cabin number and side of each cabin code."""
    cur = current_manifest(spark, base, ["Cabin"])
    return cur.select("PassengerId", F.nullif(part("Cabin", 1), F.lit("")).alias("deck"),
                      whole_number(part("Cabin", 2)).alias("number"),
                      F.nullif(part("Cabin", 3), F.lit("")).alias("side"))


def cabin_number_bins(spark: SparkSession, base: str) -> DataFrame:
    """Five quantile groups of cabin number over the table itself (minimum included)."""
    cur = current_manifest(spark, base, ["Cabin"]).cache()
    num = whole_number(part("Cabin", 2)).cast("double")
    med = (exact_quantiles(cur, {"m": (num, [0.5])})["m"] or [None])[0]
    filled = F.coalesce(num, F.lit(med).cast("double"))
    edges = drop_equal(exact_quantiles(cur, {"e": (filled, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])})["e"] or [])
    labels = [f"G{i + 1}" for i in range(len(edges) - 1)]
    if len(edges) == 1:
        grp = F.when(filled == F.lit(edges[0]), F.lit("G1"))
    elif edges:
        grp = right_closed_bins(filled, edges, labels, include_lowest=True)
    else:
        grp = F.lit(None).cast("string")
    return cur.select("PassengerId", grp.alias("number_group"))


def any_spending_flags(spark: SparkSession, base: str) -> DataFrame:
    """Row total of the amounts, any-spending flag and side-P flag."""
    cur = current_manifest(spark, base, AMOUNTS + ["Cabin"])
    total = row_total(AMOUNTS)
    return cur.select("PassengerId", total.alias("total"), flag(total > 0).alias("has_spending"),
                      flag(part("Cabin", 3) == "P").alias("side_p"))


def bool_to_int(spark: SparkSession, base: str) -> DataFrame:
    """Sleep flag as 0/1 (NULL kept) and VIP as 0/1 (NULL -> 0)."""
    cur = current_manifest(spark, base, ["CryoSleep", "VIP"])
    return cur.select("PassengerId", F.col("CryoSleep").cast("int").alias("cryo"), flag(F.col("VIP")).alias("vip"))


def missing_indicators(spark: SparkSession, base: str) -> DataFrame:
    """0/1 flags of which of eight columns were missing before imputation, for both tables."""
    train, score = _both(spark, base, MISSING_FLAG_COLUMNS)
    rows = both_tables(train, score, ["PassengerId"] + MISSING_FLAG_COLUMNS)
    flags = [(F.col(c).isNull() | (F.isnan(c) if c in NUMERIC else F.lit(False))).cast("int").alias(f"{c}_Missing")
             for c in MISSING_FLAG_COLUMNS]
    return rows.select("PassengerId", "is_training", *flags)


def split_label(spark: SparkSession, base: str) -> DataFrame:
    """The 0/1 label of labelled passengers; NULL for scoring passengers."""
    train = current_manifest(spark, base, ["Transported"])
    score = current_scoring(spark, base, ["PassengerId"])
    return train.select("PassengerId", F.lit(True).alias("is_training"), F.col("Transported").cast("int").alias("label")) \
        .unionByName(score.select("PassengerId", F.lit(False).alias("is_training"), F.lit(None).cast("int").alias("label")))


def impute_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Age and amounts filled with training medians (NULL and NaN are missing)."""
    train, score = _both(spark, base, NUMERIC)
    model = NumericImputer(NUMERIC, "median", missing="nan").fit(train)
    return _stack(model, train, score, NUMERIC)


def impute_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Nominal columns and flags filled with the most frequent training value."""
    cols = ["HomePlanet", "Destination", "CryoSleep", "VIP"]
    train, score = _both(spark, base, cols)
    model = CategoricalImputer(cols).fit(train)
    return _stack(model, train, score, cols)


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Median-fill and z-score Age and amounts with training statistics."""
    train, score = _both(spark, base, NUMERIC)
    model = Standardizer(NUMERIC, missing="nonfinite").fit(train)
    return _stack(model, train, score, NUMERIC)


def _with_cabin_parts(df):
    return df.withColumn("deck", before_first("Cabin", "/")).withColumn("side", part("Cabin", 3))


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """HomePlanet, Destination and deck dummies over training vocabularies, in long form."""
    train, score = _both(spark, base, ["HomePlanet", "Destination", "Cabin"])
    train, score = _with_cabin_parts(train), _with_cabin_parts(score)
    model = OneHotEncoder({"HomePlanet": "HP", "Destination": "Dest", "deck": "Deck"}).fit(train)
    rows = both_tables(train, score, ["PassengerId", "HomePlanet", "Destination", "deck"])
    return model.long_form(rows, ["PassengerId", "is_training"])


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    """Sorted-vocabulary codes for HomePlanet, Destination, deck and side; unseen -> -1."""
    cols = ["HomePlanet", "Destination", "deck", "side"]
    train, score = _both(spark, base, ["HomePlanet", "Destination", "Cabin"])
    train, score = _with_cabin_parts(train), _with_cabin_parts(score)
    model = LabelEncoder(cols, "ignore").fit(train)
    return _stack(model, train, score, cols)


def first_seen_encode(spark: SparkSession, base: str) -> DataFrame:
    """Cabin-number codes in order of first appearance (by receipt), missing as its own value."""
    cur = current_manifest(spark, base, ["Cabin", "received_at", "record_id"]).withColumn("number_text", part("Cabin", 2))
    model = FirstSeenEncoder("number_text", ["received_at", "record_id"], "number_code").fit(cur)
    return model.transform(cur).select("PassengerId", "number_code")


def location_features(spark: SparkSession, base: str) -> DataFrame:
    """Deck, number group, side flag and front/back flags fitted on labelled rows."""
    train, score = _both(spark, base, ["Cabin"])
    model = LocationFeatures("Cabin").fit(train)
    return _stack(model, train, score, ["deck", "number_group", "side_p", "front", "back"])


AMOUNT_FEATURE_COLUMNS = ["TotalSpending"] + [f"{c}_Ratio" for c in AMOUNTS] + [f"{c}_Log" for c in AMOUNTS] + ["TotalSpending_Log"]


def amount_features(spark: SparkSession, base: str) -> DataFrame:
    """Total, shares and log amounts of median-filled amounts, fitted on labelled rows."""
    train, score = _both(spark, base, AMOUNTS)
    model = AmountFeatures(AMOUNTS).fit(train)
    return _stack(model, train, score, AMOUNT_FEATURE_COLUMNS)


def member_features(spark: SparkSession, base: str) -> DataFrame:
    """Group size, solo flag, age-group code and VIP flag, fitted on labelled rows."""
    train, score = _both(spark, base, ["Age", "VIP"])
    model = MemberFeatures().fit(train)
    return _stack(model, train, score, ["GroupSize", "IsSolo", "AgeGroup", "VIP_flag"])


def _both_sql(cols):
    c = ", ".join(cols)
    return f"b AS (SELECT PassengerId, true AS is_training, {c} FROM cur UNION ALL SELECT PassengerId, false, {c} FROM cur_s)"


_HEAD = f"WITH {CURRENT_MANIFEST_CTE}, {CURRENT_SCORING_CTE}"

# First letters of name tokens 1 and 2.
NAME_INITIALS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
t AS (SELECT PassengerId, string_split(coalesce(Name, 'Unknown Unknown'), ' ') AS tok FROM cur)
SELECT PassengerId, nullif(substring(tok[1], 1, 1), '') AS first_initial, nullif(substring(tok[2], 1, 1), '') AS last_initial FROM t
"""

# Surname, its initial, and the name's first non-blank letter.
SURNAME_FEATURES_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
s AS (SELECT PassengerId, Name, nullif(regexp_extract(Name, '(\\S+)\\s*$', 1), '') AS surname FROM cur)
SELECT PassengerId, surname, nullif(substring(surname, 1, 1), '') AS surname_initial,
       nullif(regexp_extract(Name, '^\\s*(\\S)', 1), '') AS name_initial FROM s
"""

# Exploration age groups.
AGE_BINS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT PassengerId, CASE WHEN isnan(Age) THEN NULL
  {" ".join(f"WHEN Age > {AGE_BIN_EDGES[i]} AND Age <= {AGE_BIN_EDGES[i + 1]} THEN '{lab}'" for i, lab in enumerate(AGE_BIN_LABELS))}
  END AS age_group FROM cur
"""

# Deck, cabin number and side.
SPLIT_CABIN_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
p AS (SELECT PassengerId, string_split(Cabin, '/') AS s FROM cur)
SELECT PassengerId, nullif(s[1], '') AS deck,
       CASE WHEN regexp_matches(s[2], '^[0-9]+$') THEN TRY_CAST(s[2] AS BIGINT) END AS number,
       nullif(s[3], '') AS side FROM p
"""

# Quantile groups of cabin number over the table itself.
CABIN_NUMBER_BINS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
n AS (SELECT PassengerId, CAST(CASE WHEN regexp_matches(string_split(Cabin, '/')[2], '^[0-9]+$')
                                THEN TRY_CAST(string_split(Cabin, '/')[2] AS BIGINT) END AS DOUBLE) AS num FROM cur),
m AS (SELECT median(num) AS med FROM n),
f AS (SELECT PassengerId, coalesce(num, med) AS x FROM n, m),
q AS (SELECT list_sort(list_distinct(quantile_cont(x, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e FROM f)
SELECT PassengerId, CASE WHEN x >= e[1] AND x <= e[2] THEN 'G1' WHEN x > e[2] AND x <= e[3] THEN 'G2'
                         WHEN x > e[3] AND x <= e[4] THEN 'G3' WHEN x > e[4] AND x <= e[5] THEN 'G4'
                         WHEN x > e[5] AND x <= e[6] THEN 'G5' END AS number_group FROM f, q
"""

# Row totals of the amounts with any-spending and side-P flags.
ANY_SPENDING_FLAGS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
t AS (SELECT PassengerId, Cabin, {" + ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END" for c in AMOUNTS)} AS total FROM cur)
SELECT PassengerId, total, CAST(total > 0 AS INT) AS has_spending,
       CAST(coalesce(string_split(Cabin, '/')[3] = 'P', false) AS INT) AS side_p FROM t
"""

# Flags as 0/1.
BOOL_TO_INT_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT PassengerId, CAST(CryoSleep AS INT) AS cryo, CAST(coalesce(VIP, false) AS INT) AS vip FROM cur
"""

# Missing-value flags of eight columns, both tables.
MISSING_INDICATORS_SQL = f"""
{_HEAD}, {_both_sql(MISSING_FLAG_COLUMNS)}
SELECT PassengerId, is_training, {", ".join(f"CAST(({c} IS NULL{' OR isnan(' + c + ')' if c in NUMERIC else ''}) AS INT) AS {c}_Missing" for c in MISSING_FLAG_COLUMNS)} FROM b
"""

# 0/1 label per labelled passenger, NULL for scoring passengers.
SPLIT_LABEL_SQL = f"""
{_HEAD}
SELECT PassengerId, true AS is_training, CAST(Transported AS INT) AS label FROM cur
UNION ALL SELECT PassengerId, false, CAST(NULL AS INT) FROM cur_s
"""

# Training medians filled into both tables.
IMPUTE_NUMERIC_SQL = f"""
{_HEAD}, {_both_sql(NUMERIC)},
m AS (SELECT {", ".join(f"median(CASE WHEN NOT isnan({c}) THEN {c} END) AS {c}" for c in NUMERIC)} FROM cur)
SELECT PassengerId, is_training, {", ".join(f"CASE WHEN b.{c} IS NULL OR isnan(b.{c}) THEN m.{c} ELSE b.{c} END AS {c}" for c in NUMERIC)}
FROM b, m
"""

_CAT = ["HomePlanet", "Destination", "CryoSleep", "VIP"]

# Training modes (ties to the smallest value) filled into both tables.
IMPUTE_CATEGORICAL_SQL = f"""
{_HEAD}, {_both_sql(_CAT)},
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS c, CAST({c} AS VARCHAR) AS v FROM cur WHERE {c} IS NOT NULL" for c in _CAT)}),
k AS (SELECT c, v, count(*) AS n FROM l GROUP BY 1, 2),
md AS (SELECT c, first(v ORDER BY n DESC, v) AS v FROM k GROUP BY c),
m AS (SELECT {", ".join(f"max(CASE WHEN c = '{c}' THEN v END) AS {c}" for c in _CAT)} FROM md)
SELECT PassengerId, is_training, coalesce(b.HomePlanet, m.HomePlanet) AS HomePlanet,
       coalesce(b.Destination, m.Destination) AS Destination,
       coalesce(b.CryoSleep, CAST(m.CryoSleep AS BOOLEAN)) AS CryoSleep, coalesce(b.VIP, CAST(m.VIP AS BOOLEAN)) AS VIP
FROM b, m
"""

# Median-fill and z-score with training statistics.
STANDARDIZE_SQL = f"""
{_HEAD}, {_both_sql(NUMERIC)},
m AS (SELECT {", ".join(f"median(CASE WHEN isfinite({c}) THEN {c} END) AS {c}" for c in NUMERIC)} FROM cur),
f AS (SELECT {", ".join(f"CASE WHEN isfinite(cur.{c}) THEN cur.{c} ELSE m.{c} END AS {c}" for c in NUMERIC)} FROM cur, m),
s AS (SELECT {", ".join(f"avg({c}) AS {c}_mean, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS {c}_sd" for c in NUMERIC)} FROM f)
SELECT PassengerId, is_training, {", ".join(f"((CASE WHEN isfinite(b.{c}) THEN b.{c} ELSE m.{c} END) - s.{c}_mean) / s.{c}_sd AS {c}" for c in NUMERIC)}
FROM b, m, s
"""

_ONE_HOT = [("HomePlanet", "HP", "HomePlanet"), ("Destination", "Dest", "Destination"), ("deck", "Deck", "split_part(Cabin, '/', 1)")]

# Dummies over training vocabularies, long form.
ONE_HOT_ENCODE_SQL = f"""
{_HEAD},
b AS (SELECT PassengerId, true AS is_training, HomePlanet, Destination, split_part(Cabin, '/', 1) AS deck FROM cur
      UNION ALL SELECT PassengerId, false, HomePlanet, Destination, split_part(Cabin, '/', 1) FROM cur_s),
v AS ({" UNION ALL ".join(f"SELECT DISTINCT '{src}' AS src, '{pre}' AS pre, {expr} AS v FROM cur WHERE {expr} IS NOT NULL" for src, pre, expr in _ONE_HOT)})
{" UNION ALL ".join(f"SELECT PassengerId, is_training, pre || '_' || v AS dummy, CAST(b.{src} IS NOT DISTINCT FROM v AS INT) AS flag FROM b, (SELECT * FROM v WHERE src = '{src}')" for src, _, _ in _ONE_HOT)}
"""

_LABEL = [("HomePlanet", "HomePlanet"), ("Destination", "Destination"), ("deck", "split_part(Cabin, '/', 1)"),
          ("side", "string_split(Cabin, '/')[3]")]

# Sorted-vocabulary codes; unseen -1, NULL stays NULL.
LABEL_ENCODE_SQL = f"""
{_HEAD},
b AS (SELECT PassengerId, true AS is_training, {", ".join(f"{e} AS {n}" for n, e in _LABEL)} FROM cur
      UNION ALL SELECT PassengerId, false, {", ".join(e for _, e in _LABEL)} FROM cur_s),
{", ".join(f"v_{n} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INT) AS code FROM (SELECT DISTINCT {e} AS v FROM cur WHERE {e} IS NOT NULL))" for n, e in _LABEL)}
SELECT PassengerId, is_training,
  {", ".join(f"CASE WHEN b.{n} IS NULL THEN NULL ELSE coalesce((SELECT code FROM v_{n} WHERE v_{n}.v = b.{n}), -1) END AS {n}" for n, _ in _LABEL)}
FROM b
"""

# Cabin-number codes in order of first appearance.
FIRST_SEEN_ENCODE_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
r AS (SELECT PassengerId, string_split(Cabin, '/')[2] AS v, row_number() OVER (ORDER BY received_at, record_id) AS pos FROM cur),
f AS (SELECT v, min(pos) AS first FROM r GROUP BY v),
c AS (SELECT v, CAST(row_number() OVER (ORDER BY first) - 1 AS INT) AS code FROM f)
SELECT r.PassengerId, c.code AS number_code FROM r JOIN c ON r.v IS NOT DISTINCT FROM c.v
"""

_NUM = "CAST(CASE WHEN regexp_matches(string_split(Cabin, '/')[2], '^[0-9]+$') THEN TRY_CAST(string_split(Cabin, '/')[2] AS BIGINT) END AS DOUBLE)"

# Cabin location features fitted on labelled rows.
LOCATION_FEATURES_SQL = f"""
{_HEAD}, {_both_sql(["Cabin"])},
n AS (SELECT {_NUM} AS num FROM cur),
m AS (SELECT coalesce(median(num), 0) AS med FROM n),
q AS (SELECT list_sort(list_distinct(quantile_cont(coalesce(num, med), [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e,
             quantile_cont(coalesce(num, med), 0.33) AS q33, quantile_cont(coalesce(num, med), 0.67) AS q67 FROM n, m),
a AS (SELECT PassengerId, is_training, Cabin,
             CASE WHEN Cabin IS NULL THEN 0.0 WHEN string_split(Cabin, '/')[2] IS NULL THEN 0.0
                  ELSE coalesce({_NUM}, med) END AS x FROM b, m)
SELECT PassengerId, is_training, CASE WHEN Cabin IS NULL THEN 'Unknown' ELSE string_split(Cabin, '/')[1] END AS deck,
       CAST(CASE WHEN x > e[1] AND x <= e[2] THEN 0 WHEN x > e[2] AND x <= e[3] THEN 1 WHEN x > e[3] AND x <= e[4] THEN 2
                 WHEN x > e[4] AND x <= e[5] THEN 3 WHEN x > e[5] AND x <= e[6] THEN 4 ELSE len(e) - 1 END AS INT) AS number_group,
       CAST(coalesce(string_split(Cabin, '/')[3] = 'P', false) AS INT) AS side_p,
       CAST(x <= q33 AS INT) AS front, CAST(x >= q67 AS INT) AS back
FROM a, q
"""

_FILL = {c: f"CASE WHEN isfinite(b.{c}) THEN b.{c} ELSE m.{c} END" for c in AMOUNTS}
_FILL_CUR = {c: f"CASE WHEN isfinite(cur.{c}) THEN cur.{c} ELSE m.{c} END" for c in AMOUNTS}

# Spending features fitted on labelled rows.
AMOUNT_FEATURES_SQL = f"""
{_HEAD}, {_both_sql(AMOUNTS)},
m AS (SELECT {", ".join(f"coalesce(median(CASE WHEN isfinite({c}) THEN {c} END), 0) AS {c}" for c in AMOUNTS)} FROM cur),
tf AS (SELECT {", ".join(f"{_FILL_CUR[c]} AS {c}" for c in AMOUNTS)}, {" + ".join(_FILL_CUR[c] for c in AMOUNTS)} AS TotalSpending FROM cur, m),
lm AS (SELECT {", ".join(f"coalesce(median(CASE WHEN {c} > -1 THEN ln(1 + {c}) END), 0) AS {c}" for c in AMOUNTS + ["TotalSpending"])} FROM tf),
f AS (SELECT PassengerId, is_training, {", ".join(f"{_FILL[c]} AS {c}" for c in AMOUNTS)}, {" + ".join(_FILL[c] for c in AMOUNTS)} AS TotalSpending FROM b, m)
SELECT PassengerId, is_training, f.TotalSpending,
  {", ".join(f"f.{c} / CASE WHEN f.TotalSpending = 0 THEN 1 ELSE f.TotalSpending END AS {c}_Ratio" for c in AMOUNTS)},
  {", ".join(f"CASE WHEN f.{c} > -1 THEN ln(1 + f.{c}) ELSE lm.{c} END AS {c}_Log" for c in AMOUNTS + ["TotalSpending"])}
FROM f, lm
"""

_AGE_GROUP = ("CASE WHEN a > 0 AND a <= 18 THEN 'AgeGroup_0' WHEN a > 18 AND a <= 30 THEN 'AgeGroup_1' "
              "WHEN a > 30 AND a <= 45 THEN 'AgeGroup_2' WHEN a > 45 AND a <= 60 THEN 'AgeGroup_3' "
              "WHEN a > 60 AND a < 'inf'::DOUBLE THEN 'AgeGroup_4' ELSE 'Unknown' END")

# Group size, solo flag, age-group code and VIP flag.
MEMBER_FEATURES_SQL = f"""
{_HEAD}, {_both_sql(["Age", "VIP"])},
m AS (SELECT coalesce(median(CASE WHEN NOT isnan(Age) THEN Age END), 0) AS med FROM cur),
lt AS (SELECT {_AGE_GROUP} AS g FROM (SELECT CASE WHEN cur.Age IS NULL OR isnan(cur.Age) THEN med ELSE cur.Age END AS a FROM cur, m)),
codes AS (SELECT list_sort(list_distinct(list_concat(list(g), ['Unknown']))) AS labels FROM lt),
r AS (SELECT PassengerId, is_training, VIP, {_AGE_GROUP} AS g,
             count(*) OVER (PARTITION BY is_training, split_part(PassengerId, '_', 1)) AS GroupSize
      FROM (SELECT b.*, CASE WHEN b.Age IS NULL OR isnan(b.Age) THEN med ELSE b.Age END AS a FROM b, m))
SELECT PassengerId, is_training, GroupSize, CAST(GroupSize = 1 AS INT) AS IsSolo,
       CAST(coalesce(list_position(labels, g), list_position(labels, 'Unknown')) - 1 AS INT) AS AgeGroup,
       CAST(coalesce(VIP, false) AS INT) AS VIP_flag
FROM r, codes
"""


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """Two-component principal projection of the standardized Age and amounts."""
    from tabforge.features.pca import CenteredPCA
    train, score = _both(spark, base, NUMERIC)
    std = Standardizer(NUMERIC, missing="nonfinite").fit(train)
    ztrain, zscore = std.transform(train), std.transform(score)
    pca = CenteredPCA(NUMERIC, 2, "pc").fit(ztrain)
    return _stack(pca, ztrain, zscore, ["pc1", "pc2"])
