"""Corpus jobs over a folder of tables: each reads its whole table and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabforge.llm import (byte_pairs, collision_search, impact_search, licences, line_chunks, masked_model, merkle, packing, quality, quantised_vectors,
                          sharding, shingle_join, toxicity)
from tabforge.session import scratch_path


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def _remainder(parts: int):
    """A stable pseudo-random number below ``parts`` for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _scored(docs: DataFrame, weights, model, held_out) -> DataFrame:
    return (model.score(docs.select("doc_id", "text"), weights)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= model.THRESHOLD).cast("int").alias("predicted")))


def quality_labels(spark: SparkSession, base: str) -> DataFrame:
    """The quality labels to learn from; a fifth is held out."""
    return read(spark, base, "labels").where(_remainder(5) != 0)


def toxicity_labels(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity labels to learn from; a third is held out."""
    return read(spark, base, "labels").where(_remainder(3) != 1)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the fit."""
    docs = read(spark, base, "documents")
    return _scored(docs, quality.fit(docs, quality_labels(spark, base)), quality, _remainder(5) == 0)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out of the fit."""
    docs = read(spark, base, "documents")
    return _scored(docs, toxicity.fit(docs, toxicity_labels(spark, base)), toxicity, _remainder(3) == 1)


def encoded_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(read(spark, base, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Every document in windows of 4096 tokens: one row per piece, with the checksum of its ids."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read(spark, base, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document, at a similarity of 0.8."""
    return shingle_join.join_similar(read(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    rows = read(spark, base, "embeddings")
    return collision_search.nearest(rows, rows.where("vec_id % 100 = 0"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of vectors of equal label with a cosine of 0.93 or more."""
    return quantised_vectors.link_near(read(spark, base, "embeddings"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return line_chunks.remove_repeats(read(spark, base, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents in shards of at most 16 MB of text, and name the shard that holds each."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    path = scratch_path(spark, "shards")
    sharding.write_shards(docs, path, 16 << 20)
    return sharding.read_shards(spark, path, docs.schema).drop("text")


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """How well a masked language model of the whole corpus predicts each document."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    return masked_model.score(docs, *masked_model.fit(docs)).drop("text")


def verified_documents(spark: SparkSession, base: str) -> DataFrame:
    """Check every document against a manifest of the corpus, after a third of the texts lost their capitals.

    The manifest holds a tree per language. ``verified`` tells whether the document, as it is now, still
    leads to the root; texts without capitals are not changed by the loss.
    """
    docs = read(spark, base, "documents")
    digest = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    rows = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), F.when(_remainder(3) == 0, digest(merkle.lower_ascii(F.col("text")))).alias("now"))
    manifest = merkle.build(rows, "lang", "leaf", ["doc_id"])
    root = F.lit(manifest.root)
    folded = merkle.fold(F.coalesce("now", "leaf"), F.col("proof"))
    return merkle.prove(manifest, manifest.leaves).select(
        "doc_id", "leaf", "subroot", root.alias("root"), merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The twenty best documents for each benchmark text."""
    return impact_search.search(read(spark, base, "documents"), read(spark, base, "benchmark"))


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of every document: how many of the three common phrases, where, and all labels."""
    found = licences.find_notices(read(spark, base, "documents").select("doc_id", "text"))
    common = F.filter("places", lambda p: p["label"].isin("cc-by", "gpl", "reserved"))
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select("doc_id", "n_words", "places", common.alias("common")).select(
        "doc_id", "n_words", F.size("common").cast("long").alias("n_base"), F.array_min("common.start").cast("long").alias("first_word"),
        F.array_max("common.start").cast("long").alias("last_word"), names(F.col("common")).alias("base_labels"),
        names(F.col("places")).alias("labels"), F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
