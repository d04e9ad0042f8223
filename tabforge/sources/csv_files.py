"""Reading header CSV files with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Schema of the labelled manifest export (the scoring export lacks the label).
MANIFEST_CSV_SCHEMA = ("PassengerId string, HomePlanet string, CryoSleep boolean, Cabin string, Destination string, "
                       "Age double, VIP boolean, RoomService double, FoodCourt double, ShoppingMall double, Spa double, "
                       "VRDeck double, Name string, Transported boolean")
SCORING_CSV_SCHEMA = MANIFEST_CSV_SCHEMA.rsplit(", Transported boolean", 1)[0]


def read_csv(spark: SparkSession, path: str, schema: str = MANIFEST_CSV_SCHEMA, bad_records: str | None = None) -> DataFrame:
    """Header CSV files with an explicit schema (no inference pass); an empty field is NULL.

    ``True``/``False`` parse as booleans and ``0001_01`` stays text.  With ``bad_records``, lines
    that do not fit the schema are left out and written there as text: by field and, where the number
    of fields is wrong, whole in column ``line``.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if not bad_records:
        return reader.schema(schema).csv(path)
    # Fields are read as text and cast here, so that a line is bad whatever columns a query selects.
    kinds = StructType.fromDDL(schema)
    raw = reader.schema(StructType([StructField(f.name, StringType()) for f in kinds] + [StructField("line", StringType())]))
    rows = raw.option("columnNameOfCorruptRecord", "line").csv(path)
    typed = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in kinds}
    bad = F.col("line").isNotNull()
    for name, value in typed.items():
        bad = bad | (F.col(f"`{name}`").isNotNull() & value.isNull())
    rows.where(bad).write.parquet(bad_records)
    return rows.where(~bad).select(*[value.alias(name) for name, value in typed.items()])
