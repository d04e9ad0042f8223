"""Raw CSV export lines: split, validate, type, and quarantine what fails.

Lines are split into fields by one regular expression over the whole line (a field is either
double-quoted with doubled inner quotes, or free of commas and quotes), entirely inside Spark's
generated code.  A line is well-formed when its fields, re-joined with commas, give back the
line: any stray quote breaks that and marks the line bad.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field layout of the manifest CSV export, in header order.
MANIFEST_FIELDS = ["PassengerId", "HomePlanet", "CryoSleep", "Cabin", "Destination", "Age", "VIP",
                   "RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck", "Name", "Transported"]
MANIFEST_HEADER = ",".join(MANIFEST_FIELDS)
NUMBER_FIELDS = ["Age", "RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"]
FLAG_FIELDS = ["CryoSleep", "VIP"]
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# One field plus its terminating comma; possessive quantifiers keep long quoted fields cheap.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+),'


def raw_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def split_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_fields`` (unquoted field texts) and ``_well_formed`` (the split covers the line)."""
    raw = raw_fields(F.col(line))
    return df.withColumn("_raw", raw).withColumn(
        "_well_formed", F.array_join(F.col("_raw"), ",") == F.col(line)).withColumn(
        "_fields", F.transform("_raw", lambda f: F.when(f.startswith('"'), F.regexp_replace(
            F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f)))


def validate_manifest_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Classify every line as header, good or bad, with the first failed rule as ``reason``."""
    s = split_lines(df, line)
    f = {name: F.get(F.col("_fields"), i) for i, name in enumerate(MANIFEST_FIELDS)}
    n = F.size("_fields")
    reason = (F.when(F.col(line) == MANIFEST_HEADER, F.lit(None))
              .when(F.col(line) == "", F.lit("empty line"))
              .when(~F.col("_well_formed"), F.lit("malformed quoting"))
              .when(n != len(MANIFEST_FIELDS), F.concat(F.lit("expected 14 fields, got "), n.cast("string")))
              .when(f["PassengerId"] == "", F.lit("empty PassengerId")))
    for c in FLAG_FIELDS:
        reason = reason.when(~f[c].isin("", "True", "False"), F.lit(f"bad flag {c}"))
    reason = reason.when(~f["Transported"].isin("True", "False"), F.lit("bad label Transported"))
    for c in NUMBER_FIELDS:
        reason = reason.when((f[c] != "") & ~f[c].rlike(PLAIN_DECIMAL), F.lit(f"bad number {c}"))
    kind = F.when(F.col(line) == MANIFEST_HEADER, F.lit("header")).when(reason.isNull(), F.lit("good")).otherwise(F.lit("bad"))
    return s.withColumn("kind", kind).withColumn("reason", reason)


def typed_manifest_rows(checked: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The good lines as typed rows (empty field -> NULL; text kept exactly)."""
    good = checked.where(F.col("kind") == "good")
    cols = []
    for i, name in enumerate(MANIFEST_FIELDS):
        v = F.nullif(F.get(F.col("_fields"), i), F.lit(""))
        if name in NUMBER_FIELDS:
            v = v.cast("double")
        elif name in FLAG_FIELDS or name == "Transported":
            v = (v == "True")
        cols.append(v.alias(name))
    return good.select(*keep, *cols)


def quarantine(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("kind") == "bad").select("line_id", "file_name", "line_no", "line", "reason")
