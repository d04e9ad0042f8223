"""Fitted feature stages for the passenger layout: cabin location, spending, travel group."""

from __future__ import annotations

import json

from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.features.base import FittedEstimator, FittedModel
from tabforge.functions.columns import before_first, finite, part, whole_number
from tabforge.operators.fitting import collect_stats
from tabforge.operators.groups import with_group_size
from tabforge.operators.quantiles import exact_quantiles
from tabforge.session import scratch_path

QUANTILE_EDGES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
# Age bins (lo, hi] of the member features and their labels.
AGE_EDGES = [0, 18, 30, 45, 60, float("inf")]
AGE_LABELS = ["AgeGroup_0", "AgeGroup_1", "AgeGroup_2", "AgeGroup_3", "AgeGroup_4"]


def drop_equal(edges: list[float]) -> list[float]:
    out: list[float] = []
    for e in edges:
        if not out or e != out[-1]:
            out.append(e)
    return out


class LocationModel(FittedModel):
    def apply(self, df, cfg, state):
        cabin = F.col(cfg["cabin"])
        num_txt = part(cabin, 2)
        number = (F.when(cabin.isNull(), F.lit(0.0))
                  .when(num_txt.isNull(), F.lit(0.0))
                  .otherwise(F.coalesce(whole_number(num_txt).cast("double"), F.lit(state["median"]))))
        columns = df.columns
        df, number = df.withColumn("_number", number), F.col("_number")  # read from the text once a row
        edges = state["edges"]
        k = len(edges) - 1
        code = F.lit(k)
        for i in range(k - 1, -1, -1):
            code = F.when((number > F.lit(edges[i])) & (number <= F.lit(edges[i + 1])), F.lit(i)).otherwise(code)
        feats = [
            F.when(cabin.isNull(), F.lit("Unknown")).otherwise(part(cabin, 1)).alias("deck"),
            code.cast("int").alias("number_group"),
            F.when(cabin.isNull(), F.lit(0)).otherwise(F.when(part(cabin, 3) == "P", 1).otherwise(0)).cast("int").alias("side_p"),
            (number <= F.lit(state["q33"])).cast("int").alias("front"),
            (number >= F.lit(state["q67"])).cast("int").alias("back"),
        ]
        keep = [c for c in columns if c != cfg["cabin"] or not cfg["drop_source"]]
        return df.select(*keep, *feats)


class LocationFeatures(FittedEstimator):
    """Cabin deck, number group by training quantiles, side flag, front/back flags.

    Fit: missing numbers take the median number, then quantile edges (duplicates dropped) and
    the 0.33/0.67 quantiles are computed exactly.  Bins are ``(e_i, e_i+1]`` with the lowest edge
    excluded; a number in no bin gets the last code ('Unknown').
    """

    model_class = LocationModel

    def __init__(self, cabin="Cabin", drop_source=True):
        super().__init__(cabin=cabin, drop_source=drop_source)

    def fit_state(self, df, cfg):
        num = whole_number(part(F.col(cfg["cabin"]), 2)).cast("double")
        med = (exact_quantiles(df, {"m": (num, [0.5])})["m"] or [0.0])[0]
        q = exact_quantiles(df, {"q": (F.coalesce(num, F.lit(med)), [*QUANTILE_EDGES, 0.33, 0.67])})["q"]
        return {"median": med, "edges": drop_equal(q[:-2]), "q33": q[-2], "q67": q[-1],
                "outputs": ["deck", "number_group", "side_p", "front", "back"]}


AMOUNT_COLUMNS = ["RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"]


class AmountModel(FittedModel):
    def apply(self, df, cfg, state):
        cols = cfg["columns"]
        med, logmed = state["medians"], state["log_medians"]
        columns = df.columns
        df = df.select(*[F.coalesce(finite(F.col(c)), F.lit(med[c]).cast("double")).alias(c) if c in cols else F.col(c) for c in columns])
        df, total = df.withColumn("_total", sum((F.col(c) for c in cols[1:]), F.col(cols[0]))), F.col("_total")
        den = F.when(total == 0, F.lit(1.0)).otherwise(total)
        feats = [total.alias("TotalSpending")]
        feats += [(F.col(c) / den).alias(f"{c}_Ratio") for c in cols]

        def log(x, name):
            return F.when(x > -1, F.log1p(x)).otherwise(F.lit(logmed[name])).alias(f"{name}_Log")

        feats += [log(F.col(c), c) for c in cols] + [log(total, "TotalSpending")]
        return df.select(*columns, *feats)


class AmountFeatures(FittedEstimator):
    """Median-filled amounts, their total, per-amount shares and log1p amounts.

    NULL, NaN and infinities are missing; negatives are kept.  A log is undefined at or below -1
    and takes the training median of that log column's defined values.
    """

    model_class = AmountModel

    def __init__(self, columns=AMOUNT_COLUMNS):
        super().__init__(columns=list(columns))

    def fit_state(self, df, cfg):
        cols = cfg["columns"]
        med = {c: (q or [0.0])[0] for c, q in exact_quantiles(df, {c: (finite(F.col(c)), [0.5]) for c in cols}).items()}
        filled = {c: F.coalesce(finite(F.col(c)), F.lit(med[c])) for c in cols}
        total = sum((filled[c] for c in cols[1:]), filled[cols[0]])
        logs = {**{c: filled[c] for c in cols}, "TotalSpending": total}
        lm = exact_quantiles(df, {k: (F.when(x > -1, F.log1p(x)), [0.5]) for k, x in logs.items()})
        return {"medians": med, "log_medians": {k: (q or [0.0])[0] for k, q in lm.items()},
                "outputs": ["TotalSpending"] + [f"{c}_Ratio" for c in cols] + [f"{c}_Log" for c in cols + ["TotalSpending"]]}


class MemberModel(FittedModel):
    def apply(self, df, cfg, state):
        age = F.coalesce(F.nanvl(F.col(cfg["age"]), F.lit(None).cast("double")), F.lit(state["age_median"]))
        codes = state["codes"]
        code = F.lit(codes["Unknown"])
        for i in range(len(AGE_LABELS) - 1, -1, -1):
            lo, hi = AGE_EDGES[i], AGE_EDGES[i + 1]
            upper = (age <= F.lit(hi)) if hi != float("inf") else (age < F.lit(hi))
            code = F.when((age > F.lit(lo)) & upper, F.lit(codes.get(AGE_LABELS[i], codes["Unknown"]))).otherwise(code)
        feats = [code.cast("int").alias("AgeGroup"),
                 F.when(F.col(cfg["vip"]).cast("int") == 1, 1).otherwise(0).cast("int").alias("VIP_flag")]
        if not cfg.get("group_size", True):
            return df.select(*df.columns, *feats)
        sized = with_group_size(df, before_first(F.col(cfg["id"]), "_"), "GroupSize", "_grp")
        size = [F.col("GroupSize"), F.when(F.col("GroupSize") == 1, 1).otherwise(0).cast("int").alias("IsSolo")]
        return sized.select(*[c for c in df.columns], *size, *feats)


class MemberFeatures(FittedEstimator):
    """Travel-group size and solo flag (counted within the table being transformed), age-group
    code over the bins seen in training plus 'Unknown', and VIP as 0/1.

    Group size is a statistic of the batch being transformed (a count joined back); with
    ``group_size=False`` the stage is a pure projection, usable on a stream."""

    model_class = MemberModel

    def __init__(self, id="PassengerId", age="Age", vip="VIP", group_size=True):
        super().__init__(id=id, age=age, vip=vip, group_size=group_size)

    def fit_state(self, df, cfg):
        age_col = F.nanvl(F.col(cfg["age"]), F.lit(None).cast("double"))
        med = (exact_quantiles(df, {"m": (age_col, [0.5])})["m"] or [0.0])[0]
        age = F.coalesce(age_col, F.lit(med))
        seen = collect_stats(df, {lab: F.count_if((age > F.lit(AGE_EDGES[i])) & (
            (age <= F.lit(AGE_EDGES[i + 1])) if AGE_EDGES[i + 1] != float("inf") else (age < F.lit(AGE_EDGES[i + 1]))))
            for i, lab in enumerate(AGE_LABELS)})
        labels = sorted([lab for lab in AGE_LABELS if seen[lab] > 0] + ["Unknown"])
        return {"age_median": med, "codes": {lab: i for i, lab in enumerate(labels)},
                "outputs": ["GroupSize", "IsSolo", "AgeGroup", "VIP_flag"]}


class _CodesWriter(DefaultParamsWriter):
    """Saves the vocabulary table with the model, so that it no longer needs the one that fitting wrote."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary(SparkSession.active()).write.parquet(f"{path}/codes")


class _CodesReader(DefaultParamsReader):
    def load(self, path: str) -> "FirstSeenModel":
        model = super().load(path)
        model._set(state=json.dumps({**model.fitted(), "table": f"{path}/codes"}))
        return model


class FirstSeenModel(FittedModel):
    """Codes joined from the vocabulary table that fitting wrote, or that was saved with the model."""

    def write(self) -> _CodesWriter:
        return _CodesWriter(self)

    @classmethod
    def read(cls) -> _CodesReader:
        return _CodesReader(cls)

    def vocabulary(self, spark) -> DataFrame:
        return spark.read.parquet(self.fitted()["table"])

    def apply(self, df, cfg, state):
        codes = self.vocabulary(df.sparkSession).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        joined = df.drop(cfg["output"]).join(codes, F.col(cfg["column"]).cast("string").eqNullSafe(F.col("_value")), "left")
        return joined.withColumn(cfg["output"], F.coalesce("_code", F.lit(state["unseen_code"])).cast("int")).drop("_value", "_code")


class FirstSeenEncoder(FittedEstimator):
    """Dense codes in order of first appearance (by ``order`` columns); NULL is a value of its own;
    values unseen at fit share the next code. The vocabulary may grow with the data: it is written as
    a table under the session's checkpoint folder, and saved with the model."""

    model_class = FirstSeenModel

    def __init__(self, column="value", order=("received_at", "record_id"), output="code"):
        super().__init__(column=column, order=list(order), output=output)

    def fit_state(self, df, cfg):
        path = scratch_path(df.sparkSession, "first-seen-codes")
        first_seen_codes(df, F.col(cfg["column"]).cast("string"), cfg["order"]).write.parquet(path)
        return {"table": path, "unseen_code": df.sparkSession.read.parquet(path).count()}


def first_seen_codes(df: DataFrame, value, order: list[str]) -> DataFrame:
    """(value, code): dense codes 0.. by the first row of each distinct value (NULL included).

    The first row per value is a partial aggregate; codes are ranks of those first rows, computed
    with bucketed running counts rather than a single-task window.
    """
    from tabforge.operators.ranks import weight_before
    firsts = df.groupBy(value.alias("value")).agg(F.min(F.struct(*[F.col(c) for c in order])).alias("first"))
    ranked = weight_before(firsts.withColumn("one", F.lit(1)), [], "first", "one", before_col="code")
    return ranked.select("value", F.col("code").cast("int").alias("code"))
