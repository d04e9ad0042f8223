"""General fitted stages: imputers, scaler, encoders."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.features.base import FittedEstimator, FittedModel
from tabforge.functions.columns import finite, no_nan
from tabforge.operators.fitting import collect_stats
from tabforge.operators.quantiles import exact_quantiles


def missing_to_null(c: Column, missing: str) -> Column:
    """'nan': NULL and NaN are missing; 'nonfinite': infinities too; 'null': only NULL."""
    if missing == "nonfinite":
        return finite(c)
    if missing == "nan":
        return no_nan(c)
    return c


def column_modes(df: DataFrame, columns: list[str]) -> dict:
    """Most frequent non-NULL value per column, ties to the smallest value.

    Scales to any cardinality: values are counted with a partial aggregate and the winner per
    column is a ``min`` over (negated count, value), never a per-column value map in one buffer.
    """
    if not columns:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
    counts = (df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("v").isNotNull())
              .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("c").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("b"))
    found = {r["c"]: r["b"]["v"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def typed_literal(value, dtype: str) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if dtype == "boolean":
        return F.lit(str(value).lower() == "true")
    return F.lit(value).cast(dtype)


class NumericImputerModel(FittedModel):
    def apply(self, df, cfg, state):
        fills = state["fills"]
        out = []
        for c in df.columns:
            if c in fills:
                x = missing_to_null(F.col(c), cfg.get("missing", "nan"))
                out.append(F.coalesce(x, F.lit(fills[c]).cast("double")).alias(c))
            else:
                out.append(F.col(c))
        if cfg.get("add_indicators"):
            out += [missing_to_null(F.col(c), cfg.get("missing", "nan")).isNull().cast("int").alias(f"{c}_Missing")
                    for c in fills]
        return df.select(*out)


class NumericImputer(FittedEstimator):
    """Fill missing numbers with the training median, mean, mode or a constant.

    ``missing`` says what counts as missing: 'nan' (NULL or NaN) or 'nonfinite' (also +/-inf).
    The median is exact; ``exact=False`` uses ``percentile_approx`` for very high
    cardinality columns.  An all-missing column fails at fit unless the strategy is 'constant'.
    """

    model_class = NumericImputerModel

    def __init__(self, columns=(), strategy="median", fill_value=0.0, missing="nan", exact=True,
                 add_indicators=False):
        super().__init__(columns=list(columns), strategy=strategy, fill_value=fill_value, missing=missing,
                         exact=exact, add_indicators=add_indicators)

    def fit_state(self, df, cfg):
        cols, strategy = cfg["columns"], cfg["strategy"]
        if strategy == "constant":
            return {"fills": {c: float(cfg["fill_value"]) for c in cols}}
        exprs, medians = {}, {}
        for c in cols:
            x = missing_to_null(F.col(c), cfg["missing"])
            if strategy == "median":
                if cfg["exact"]:
                    medians[c] = (x, [0.5])
                else:
                    exprs[c] = F.percentile_approx(x, 0.5, 10000)
            elif strategy == "mean":
                exprs[c] = F.avg(x)
            elif strategy == "mode":
                exprs[c] = F.mode(x, True)
            else:
                raise ValueError(f"unknown strategy {strategy}")
        stats = collect_stats(df, exprs) | {c: q and q[0] for c, q in exact_quantiles(df, medians).items()}
        empty = [c for c in cols if stats[c] is None]
        if empty:
            raise ValueError(f"cannot fit {strategy} of all-missing columns {empty}")
        return {"fills": {c: float(stats[c]) for c in cols}}


class CategoricalImputerModel(FittedModel):
    def apply(self, df, cfg, state):
        fills = state["fills"]
        return df.select(*[
            F.coalesce(F.col(c), typed_literal(fills[c], df.schema[c].dataType.simpleString())).alias(c)
            if c in fills else F.col(c) for c in df.columns])


class CategoricalImputer(FittedEstimator):
    """Fill missing categories with the most frequent training value (ties: smallest) or a constant."""

    model_class = CategoricalImputerModel

    def __init__(self, columns=(), strategy="most_frequent", fill_value="missing_value"):
        super().__init__(columns=list(columns), strategy=strategy, fill_value=fill_value)

    def fit_state(self, df, cfg):
        cols = cfg["columns"]
        if cfg["strategy"] == "constant":
            return {"fills": {c: cfg["fill_value"] for c in cols}}
        modes = column_modes(df, cols)
        empty = [c for c in cols if modes[c] is None]
        if empty:
            raise ValueError(f"cannot fit the mode of all-missing columns {empty}")
        return {"fills": modes}


class StandardizerModel(FittedModel):
    def apply(self, df, cfg, state):
        st = state["stats"]
        out = []
        for c in df.columns:
            if c in st:
                m, mean, sd = st[c]
                x = F.coalesce(missing_to_null(F.col(c), cfg["missing"]), F.lit(m).cast("double"))
                if cfg["scale"]:
                    x = (x - F.lit(mean)) / F.lit(sd if sd else 1.0)
                out.append(x.alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)


class Standardizer(FittedEstimator):
    """Median-fill, then z-score with the training mean and population standard deviation.

    A zero standard deviation divides by 1.  Two aggregate passes: medians first, then the
    moments of the filled values (``stddev_pop``; MLlib's scaler uses the sample deviation).
    """

    model_class = StandardizerModel

    def __init__(self, columns=(), missing="nonfinite", scale=True):
        super().__init__(columns=list(columns), missing=missing, scale=scale)

    def fit_state(self, df, cfg):
        cols = cfg["columns"]
        meds = {c: q and q[0] for c, q in exact_quantiles(df, {c: (missing_to_null(F.col(c), cfg["missing"]), [0.5]) for c in cols}).items()}
        filled = {c: F.coalesce(missing_to_null(F.col(c), cfg["missing"]), F.lit(meds[c]).cast("double")) for c in cols}
        mom = collect_stats(df, {**{f"{c}__mean": F.avg(filled[c]) for c in cols},
                                 **{f"{c}__sd": F.stddev_pop(filled[c]) for c in cols}})
        return {"stats": {c: [meds[c], mom[f"{c}__mean"], mom[f"{c}__sd"]] for c in cols}}


def dummy_name(prefix: str, value: str, taken: set[str]) -> str:
    """A safe column name: non-alphanumerics become '_', case-insensitive collisions get a suffix."""
    base = f"{prefix}_" + re.sub(r"[^0-9A-Za-z]", "_", value)
    name, i = base, 1
    while name.lower() in taken:
        i += 1
        name = f"{base}_{i}"
    taken.add(name.lower())
    return name


def sorted_vocabulary(df: DataFrame, columns: list[str], max_size: int = 100000) -> dict[str, list[str]]:
    """Distinct non-NULL values per column in code-point order, from one aggregate job."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
    distinct = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("v").isNotNull()).distinct()
    sizes = {r["c"]: r["n"] for r in distinct.groupBy("c").count().withColumnRenamed("count", "n").collect()}
    too_big = [c for c, n in sizes.items() if n > max_size]
    if too_big:
        raise ValueError(f"vocabularies of {too_big} exceed {max_size} values")
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in distinct.collect():
        vocab[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in vocab.items()}


class OneHotModel(FittedModel):
    def apply(self, df, cfg, state):
        dummies = [F.col(src).cast("string").eqNullSafe(F.lit(val)).cast("int").alias(name)
                   for src, items in state["dummies"].items() for val, name in items]
        keep = [c for c in df.columns if not (cfg["drop_sources"] and c in state["dummies"])]
        return df.select(*keep, *dummies)

    def long_form(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """One row per input row and dummy: (keys..., dummy, flag)."""
        state = self.fitted()
        items = F.array(*[F.struct(F.lit(f"{self.cfg()['prefixes'][src]}_{val}").alias("dummy"),
                                   F.col(src).cast("string").eqNullSafe(F.lit(val)).cast("int").alias("flag"))
                          for src, pairs in state["dummies"].items() for val, _ in pairs])
        return df.select(*keys, F.explode(items).alias("_d")).select(*keys, "_d.dummy", "_d.flag")


class OneHotEncoder(FittedEstimator):
    """One 0/1 column per training value, vocabularies frozen at fit (unseen and NULL: all zero).

    Unlike ``ml.feature.OneHotEncoder`` no category is dropped and no index stage is needed; the
    dummies are plain int columns named ``<prefix>_<value>`` with unsafe characters replaced.
    """

    model_class = OneHotModel

    def __init__(self, prefixes=None, drop_sources=True, max_size=10000):
        super().__init__(prefixes=dict(prefixes or {}), drop_sources=drop_sources, max_size=max_size)

    def fit_state(self, df, cfg):
        vocab = sorted_vocabulary(df, list(cfg["prefixes"]), cfg["max_size"])
        taken = {c.lower() for c in df.columns}
        dummies = {src: [(v, dummy_name(prefix, v, taken)) for v in vocab[src]] for src, prefix in cfg["prefixes"].items()}
        return {"dummies": dummies, "outputs": [n for items in dummies.values() for _, n in items]}


class LabelEncoderModel(FittedModel):
    def apply(self, df, cfg, state):
        out = []
        for c in df.columns:
            if c not in state["vocab"]:
                out.append(F.col(c))
                continue
            vocab = state["vocab"][c]
            x = F.col(c).cast("string")
            code = F.try_element_at(F.create_map(*[a for i, v in enumerate(vocab) for a in (F.lit(v), F.lit(i))]), x) \
                if vocab else F.lit(None).cast("int")
            unseen = x.isNotNull() & code.isNull()
            if cfg["handle_unknown"] == "error":
                code = F.when(unseen, F.raise_error(F.concat(F.lit(f"unseen value in {c}: "), x))).otherwise(code)
            else:
                code = F.when(unseen, F.lit(-1)).otherwise(code)
            out.append(code.cast("int").alias(c))
        return df.select(*out)


class LabelEncoder(FittedEstimator):
    """Integer code = position in the sorted training values; unseen -> -1 ('ignore') or an error.

    Small vocabularies become a literal map evaluated inside generated code; the order is the
    same as ``StringIndexer(stringOrderType='alphabetAsc')``.
    """

    model_class = LabelEncoderModel

    def __init__(self, columns=(), handle_unknown="ignore", max_size=100000):
        super().__init__(columns=list(columns), handle_unknown=handle_unknown, max_size=max_size)

    def fit_state(self, df, cfg):
        return {"vocab": sorted_vocabulary(df, cfg["columns"], cfg["max_size"])}
