"""Type detection and conversion: the first stage of the main feature chain."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabforge.features.base import FittedEstimator, FittedModel
from tabforge.functions.columns import DECIMAL_PATTERN, finite, part, whole_number
from tabforge.operators.fitting import collect_stats
from tabforge.operators.profile import INTEGER_TYPES


class TypeConverterModel(FittedModel):
    def apply(self, df, cfg, state):
        out = []
        for c in df.columns:
            if c in state["numeric_text"]:
                x = F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).try_cast("double"))
                out.append(x.cast(state["types"].get(c, "double")).alias(c))
            elif c in state["types"]:
                out.append(F.col(c).cast(state["types"][c]).alias(c))
            else:
                out.append(F.col(c))
        if cfg["cabin"] and cfg["cabin"] in df.columns:
            out.append(whole_number(part(F.col(cfg["cabin"]), 2)).cast("float").alias("Cabin_num"))
        return df.select(*out)


class TypeConverter(FittedEstimator):
    """Detect categorical and numeric columns at fit, then cast them consistently.

    * A text column is categorical when distinct non-NULL values / rows < ``category_threshold``.
    * A text column is numeric when every non-NULL value is a plain decimal; it is cast with the
      same guarded parse at transform, so an unparsable value becomes NULL.
    * With ``narrow``, numeric columns get compact types: doubles become 32-bit floats and
      whole-number columns the narrowest integer type holding the training range.
    * With ``cabin``, a numeric cabin number is appended as ``Cabin_num``.
    All statistics come from one aggregate job per kind of check.
    """

    model_class = TypeConverterModel

    def __init__(self, category_threshold=0.05, narrow=True, cabin="Cabin", exclude=("PassengerId", "record_id", "Transported", "updated_at", "received_at")):
        super().__init__(category_threshold=category_threshold, narrow=narrow, cabin=cabin, exclude=list(exclude))

    def fit_state(self, df, cfg):
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in cfg["exclude"]]
        nums = [f.name for f in df.schema.fields if f.name not in cfg["exclude"] and f.dataType.simpleString() in (
            "double", "float", "int", "bigint", "smallint", "tinyint")]
        aggs = {"__rows": F.count(F.lit(1))}
        for c in text:
            aggs[f"{c}__d"] = F.count_distinct(F.col(c))
            aggs[f"{c}__n"] = F.count(F.col(c))
            aggs[f"{c}__p"] = F.count_if(F.col(c).rlike(DECIMAL_PATTERN))
        st = collect_stats(df, aggs) if aggs else {}
        rows = st.get("__rows", 0) or 1
        categorical = [c for c in text if st[f"{c}__d"] / rows < cfg["category_threshold"]]
        numeric_text = [c for c in text if st[f"{c}__n"] > 0 and st[f"{c}__p"] == st[f"{c}__n"]]
        types: dict[str, str] = {}
        if cfg["narrow"]:
            cand = nums + numeric_text
            rng = collect_stats(df, {**{f"{c}__lo": F.min(finite(F.col(c).cast("double"))) for c in cand},
                                     **{f"{c}__hi": F.max(finite(F.col(c).cast("double"))) for c in cand},
                                     **{f"{c}__frac": F.count_if(finite(F.col(c).cast("double")) != F.floor(F.col(c).cast("double")))
                                        for c in cand}}) if cand else {}
            for c in cand:
                lo, hi = rng[f"{c}__lo"], rng[f"{c}__hi"]
                is_whole = df.schema[c].dataType.simpleString() in ("int", "bigint", "smallint", "tinyint")
                if is_whole and lo is not None:
                    types[c] = next(t for t, a, b in INTEGER_TYPES if lo >= a and hi <= b)
                else:
                    types[c] = "float"
        return {"categorical": categorical, "numeric_text": numeric_text, "types": types}


class NameInitialsModel(FittedModel):
    def apply(self, df, cfg, state):
        toks = F.split(F.coalesce(F.col(cfg["name"]), F.lit("Unknown Unknown")), " ")
        first = F.nullif(F.substring(F.get(toks, 0), 1, 1), F.lit(""))
        second = F.nullif(F.substring(F.get(toks, 1), 1, 1), F.lit(""))
        keep = [c for c in df.columns if c != cfg["name"]]
        return df.select(*keep, first.alias("FirstNameInitial"), second.alias("LastNameInitial"))


class NameInitials(FittedEstimator):
    """Replace the name by the first letters of its first two space-separated tokens."""

    model_class = NameInitialsModel

    def __init__(self, name="Name"):
        super().__init__(name=name)

    def fit_state(self, df, cfg):
        return {"outputs": ["FirstNameInitial", "LastNameInitial"]}
