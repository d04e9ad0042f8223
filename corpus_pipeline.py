"""Clean a document table and pack it for training, stage by stage.

Each stage is a function ``(spark, docs, sf_dir)`` that returns a table; ``run`` writes each one as
Parquet and reads it back for the next, so that a lost executor never costs more than one stage.
``sf_dir`` is the folder of tables, of which ``labels`` trains the two classifiers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabforge.llm import line_chunks, packing, quality, queries, shingle_join, toxicity
from tabforge.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    weights = toxicity.fit(docs, queries.toxicity_labels(spark, sf_dir))
    return toxicity.score(docs, weights).where(F.col("score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score misses the threshold."""
    weights = quality.fit(docs, queries.quality_labels(spark, sf_dir))
    return quality.score(docs, weights).where(F.col("score") >= quality.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out of the texts; a document of which nothing is left goes."""
    cleaned = line_chunks.remove_repeats(docs)
    left = F.col("text").rlike(r"\S") | (F.col("removed_chars") == 0)
    cleaned = cleaned.where(F.coalesce(left, F.lit(True)))
    return cleaned.withColumn("n_chars", F.when(F.col("removed_chars") > 0, F.length("text")).otherwise(F.col("n_chars"))
                              .cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    groups = shingle_join.join_similar(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows of 4096: one row per piece, with its ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
