"""Stages of the second (missing-indicator) preprocessor."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabforge.features.base import FittedEstimator, FittedModel
from tabforge.features.passenger import drop_equal
from tabforge.functions.columns import before_first, is_missing, part, right_closed_bins, whole_number
from tabforge.operators.fitting import collect_stats
from tabforge.operators.groups import with_group_size
from tabforge.operators.quantiles import exact_quantiles

# Exploration age groups used as dummies: right-closed bins over these edges, with these labels.
AGE_EDGES = [0, 12, 18, 25, 35, 50, 100]
AGE_LABELS = ["Child", "Teen", "Young Adult", "Adult", "Middle Aged", "Senior"]


class MissingFlagsModel(FittedModel):
    def apply(self, df, cfg, state):
        flags = [is_missing(F.col(c), df.schema[c].dataType.simpleString()).cast("int").alias(f"{c}_Missing")
                 for c in cfg["columns"]]
        return df.select(*df.columns, *flags)


class MissingFlags(FittedEstimator):
    """``<col>_Missing`` 0/1 flags, taken before any imputation (no fitted state)."""

    model_class = MissingFlagsModel

    def __init__(self, columns=()):
        super().__init__(columns=list(columns))

    def fit_state(self, df, cfg):
        return {"outputs": [f"{c}_Missing" for c in cfg["columns"]]}


class CabinGroupsModel(FittedModel):
    def apply(self, df, cfg, state):
        cabin = F.coalesce(F.col("Cabin"), F.lit("Unknown/0/Unknown"))
        num = whole_number(F.coalesce(part(cabin, 2), F.lit("0"))).cast("double")
        columns = df.columns
        df, filled = df.withColumn("_number", F.coalesce(num, F.lit(state["median"]))), F.col("_number")  # read from the text once a row
        edges = state["edges"]
        codes = None
        for i in range(len(edges) - 1):
            lo_ok = (filled >= F.lit(edges[0])) if i == 0 else (filled > F.lit(edges[i]))
            cond = lo_ok & (filled <= F.lit(edges[i + 1]))
            codes = F.when(cond, F.lit(i)) if codes is None else codes.when(cond, F.lit(i))
        code = codes if codes is not None else F.lit(None)
        return df.select(*columns, before_first(cabin, "/").alias("Deck"), code.cast("int").alias("Cabin_Number_Group"),
                         F.when(part(cabin, 3) == "P", 1).otherwise(0).cast("int").alias("Cabin_Side_P"))


class CabinGroups(FittedEstimator):
    """Deck, side-P flag and a code for the quintile group of the cabin number (edges fitted on
    training rows, lowest edge included); a missing cabin reads as 'Unknown/0/Unknown'."""

    model_class = CabinGroupsModel

    def fit_state(self, df, cfg):
        cabin = F.coalesce(F.col("Cabin"), F.lit("Unknown/0/Unknown"))
        num = whole_number(F.coalesce(part(cabin, 2), F.lit("0"))).cast("double")
        med = (exact_quantiles(df, {"m": (num, [0.5])})["m"] or [0.0])[0]
        e = exact_quantiles(df, {"e": (F.coalesce(num, F.lit(med)), [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])})["e"]
        return {"median": med, "edges": drop_equal(e)}


class GroupAndSpendModel(FittedModel):
    def apply(self, df, cfg, state):
        sized = with_group_size(df, before_first("PassengerId", "_"), "_gs", "_grp")
        amounts = cfg["amounts"]
        sized = sized.withColumns({"_total": sum((F.col(c) for c in amounts[1:]), F.col(amounts[0])), "_age": right_closed_bins(F.col("Age"), AGE_EDGES, AGE_LABELS)})
        total, age = F.col("_total"), F.col("_age")
        gs = (F.col("_gs") - F.lit(state["gs_mean"])) / F.lit(state["gs_sd"] or 1.0)
        logs = [F.when(F.col(c) > -1, F.log1p(F.col(c))).alias(f"{c}_Log") for c in amounts]
        logs.append(F.when(total > -1, F.log1p(total)).alias("TotalSpending_Log"))
        dummies = [(age == F.lit(lab)).cast("int").alias(f"Age_{lab}") for lab in AGE_LABELS]
        return sized.select(*df.columns, gs.alias("GroupSize"), F.when(F.col("_gs") == 1, 1).otherwise(0).alias("IsSolo"),
                            total.alias("TotalSpending"), (total > 0).cast("int").alias("HasAnySpending"), *logs, *dummies)


class GroupAndSpend(FittedEstimator):
    """Group size (standardized with training statistics), solo flag, total of the (already
    scaled) amounts, any-spending flag, log1p columns and age-group dummies."""

    model_class = GroupAndSpendModel

    def __init__(self, amounts=("RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck")):
        super().__init__(amounts=list(amounts))

    def fit_state(self, df, cfg):
        sizes = with_group_size(df.select("PassengerId"), before_first("PassengerId", "_"), "_gs", "_grp")
        st = collect_stats(sizes, {"m": F.avg("_gs"), "s": F.stddev_pop("_gs")})
        return {"gs_mean": st["m"], "gs_sd": st["s"]}
