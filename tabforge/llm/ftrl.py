"""Logistic regression over hashed text features, trained with follow-the-regularised-leader steps.

Training runs in one pass of tasks: each task takes a shard of the labelled rows, learns its own
weights, and emits the non-zero ones with the squared gradients behind them. A grouped sum then
averages every coordinate by that evidence, so a word seen by one shard keeps its full weight. Only
the combined weights, at most one per hash slot, reach the driver and are broadcast for scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabforge.llm.hashing import text_slices

#: From the bytes and row offsets of some texts: text number and 64-bit hash of each feature occurrence.
Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Settings:
    """How to learn and score.

    ``bits``: log2 of the hash slots. ``max_labelled``: about how many labelled rows are learnt from;
    ``shard_rows``: about how many of them one task learns from. ``presence``: a feature counts once per
    text; otherwise by its share of the text's features.
    """

    bits: int = 18
    presence: bool = True
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 4
    max_labelled: int = 24_000
    shard_rows: int = 8_000


#: Weight of a text's whole feature mass, against 1 for the intercept, when features count by share.
SHARE_SCALE = 16.0


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Slot of each hash; slot 0 is the intercept's."""
    return (hashes % np.uint64((1 << bits) - 1)).astype(np.int64) + 1


def _samples(texts, features: Features, s: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct slots and their values for each text, the intercept first."""
    for first, end, data, offsets in text_slices(texts):
        doc, hashes = features(data, offsets)
        order = np.argsort(doc, kind="stable")
        doc, slot = doc[order], _slots(hashes[order], s.bits)
        cuts = np.searchsorted(doc, np.arange(end - first + 1)).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            own, count = np.unique(slot[a:b], return_counts=True)
            own = np.r_[0, own].astype(np.int32)
            # A shard's samples are held through all epochs: where every value is 1, it is stored once.
            yield own, np.broadcast_to(1.0, len(own)) if s.presence else np.r_[1.0, count * (SHARE_SCALE / max(1, b - a))].astype(np.float32)


def fit_shard(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Weights and accumulated squared gradients after ``epochs`` passes over the rows."""
    z, n = np.zeros(1 << s.bits), np.zeros(1 << s.bits)

    def weights(zi, ni):
        return np.where(np.abs(zi) <= s.l1, 0.0, (np.sign(zi) * s.l1 - zi) / ((s.beta + np.sqrt(ni)) / s.alpha + s.l2))

    for epoch in range(s.epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            slot, value = rows[i][0].astype(np.intp), rows[i][1].astype(float)
            zi, ni = z[slot], n[slot]
            w = weights(zi, ni)
            g = (_sigmoid(w @ value) - labels[i]) * value
            grown = ni + g * g
            z[slot] = zi + g - (np.sqrt(grown) - np.sqrt(ni)) / s.alpha * w
            n[slot] = grown
    return weights(z, n), n


def fit(docs: DataFrame, labels: DataFrame, features: Features, s: Settings) -> np.ndarray:
    """Learn weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0/1).

    About ``max_labelled`` labelled rows are used, picked by a hash of their id; all of them when
    there are fewer. Rows without id or label are passed over; of several labels for one id the
    largest counts. Without any labelled row every weight is 0 and every text scores 0.5.
    """
    labels = (labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    known = labels.count()
    share = min(1.0, s.max_labelled / max(1, known))
    shards = max(1, round(known * share / s.shard_rows))
    picked = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    # About max_labelled rows of 16 bytes, however large the corpus is: safe to broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").repartition(shards, "doc_id").sortWithinPartitions("doc_id", "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, known = [], []
        for batch in batches:  # texts go as soon as their features are taken
            samples.extend(_samples(batch["text"], features, s))
            known.extend(batch["label"].to_pylist())
        if samples:
            w, n = fit_shard(samples, np.array(known), s)
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array(n[used]), pa.array(n[used] * w[used])], ["slot", "n", "nw"])

    parts = (rows.mapInArrow(learn, "slot int, n double, nw double").groupBy("slot")
             .agg((F.sum("nw") / F.sum("n")).cast("float").alias("w")).where("w != 0").toArrow())
    out = np.zeros(1 << s.bits, np.float32)
    out[parts["slot"].to_numpy()] = parts["w"].to_numpy()
    return out


def logits(texts, weights: np.ndarray, features: Features, s: Settings) -> np.ndarray:
    """Intercept plus the sparse dot product of each text's features with the weights."""
    total = np.full(len(texts), float(weights[0]))
    for first, end, data, offsets in text_slices(texts):
        doc, hashes = features(data, offsets)
        slot = _slots(hashes, s.bits)
        size = np.bincount(doc, minlength=end - first)
        known = np.flatnonzero(weights[slot])
        doc, slot = doc[known], slot[known]
        if s.presence:
            doc, slot = np.divmod(np.unique(doc * (1 << s.bits) + slot), 1 << s.bits)
        dot = np.bincount(doc, weights[slot].astype(float), end - first)
        total[first:end] += dot if s.presence else dot * SHARE_SCALE / np.maximum(size, 1)
    return total


def score(docs: DataFrame, weights: np.ndarray, features: Features, s: Settings, column: str = "score") -> DataFrame:
    """Add the probability of label 1 as ``column`` to every row, replacing a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _sigmoid(logits(batch.column(at), shared.value, features, s))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], names=[*batch.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
