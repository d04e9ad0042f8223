"""Document scores from a masked language model that sees both sides of each word.

The model predicts a word from its two neighbours on each side. It is trained on masked positions of
every document: each task starts from the shared parameters, learns from its own documents, and the
results are averaged by the number of words behind them. A document's score is the sum of the
log-probabilities of all its words, each predicted from the words around it.

Words are ids: frequent words have their own, rarer ones share ids by hash. The output goes in two
steps, a group of ids and then an id within it, so that a prediction costs two short softmaxes. A rare
word's probability is that of its id times the word's share of all occurrences of the id, from the
counts of all words of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tabforge.llm.grouping import by_key
from tabforge.llm.hashing import Words, mix, text_slices, words
from tabforge.session import checkpoint_root

NEIGHBOURS = (-2, -1, 1, 2)
SLICES = 16


@dataclass(frozen=True)
class Settings:
    """``groups`` squared is the number of ids, of which ``shared`` stand for rare words by hash.
    In each of ``rounds`` passes, one word in ``mask_every`` is masked and learnt from. Each task holds
    the counts of up to ``held`` words; those of the others are joined to the texts."""

    groups: int = 64
    shared: int = 1_024
    hidden: int = 32
    rounds: int = 2
    mask_every: int = 14
    batch: int = 2_048
    rate: float = 0.5
    held: int = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The words of a corpus. ``frequent`` have ids of their own, most frequent first. ``held``, in order
    of hash, are these and the next most frequent, with the logs of their counts; ``rest`` (word, n) are
    all others that occur more than once. ``behind_log`` is the log of the occurrences behind each shared id."""

    frequent: np.ndarray
    held: np.ndarray
    held_log: np.ndarray
    behind_log: np.ndarray
    rest: DataFrame | None


class Model:
    """Parameters in one flat array, with named views on it."""

    def __init__(self, s: Settings, flat: np.ndarray | None = None):
        self.s, g, h, ids = s, s.groups, s.hidden, s.groups ** 2
        shapes = {"context": (len(NEIGHBOURS), ids + 1, h), "bias": (h,), "group": (h, g), "group_bias": (g,), "inner": (g, h, g), "inner_bias": (g, g)}
        sizes = [int(np.prod(v)) for v in shapes.values()]
        if flat is None:
            flat = np.random.default_rng(5).normal(0, 0.1, sum(sizes)).astype(np.float32)
        self.flat = flat
        for (name, shape), part in zip(shapes.items(), np.split(flat, np.cumsum(sizes)[:-1])):
            setattr(self, name, part.reshape(shape))

    def hidden_layer(self, around: np.ndarray) -> np.ndarray:
        total = self.context[0][around[:, 0]]
        for k in range(1, len(NEIGHBOURS)):
            total += self.context[k][around[:, k]]
        total += self.bias
        return np.tanh(total, out=total)

    def log_probability(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target id given the ids around it."""
        order = np.argsort(target, kind="stable")
        h, (group, inner) = self.hidden_layer(around[order]), np.divmod(target[order], self.s.groups)
        own = _log_share(h @ self.group + self.group_bias, group)
        for g, rows in _runs(group):
            own[rows] += _log_share(h[rows] @ self.inner[g] + self.inner_bias[g], inner[rows])
        out = np.empty_like(own)
        out[order] = own
        return out

    def learn(self, around: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One gradient step on the mean log-probability of a batch."""
        order = np.argsort(target, kind="stable")
        around, target = around[order], target[order]
        h, (group, inner) = self.hidden_layer(around), np.divmod(target, self.s.groups)
        step = np.float32(rate / len(h))
        error = -_softmax(h @ self.group + self.group_bias)
        error[np.arange(len(h)), group] += 1
        back = error @ self.group.T
        for g, rows in _runs(group):
            own = -_softmax(h[rows] @ self.inner[g] + self.inner_bias[g])
            own[np.arange(len(own)), inner[rows]] += 1
            back[rows] += own @ self.inner[g].T
            self.inner[g] += step * (h[rows].T @ own)
            self.inner_bias[g] += step * own.sum(0)
        self.group += step * (h.T @ error)
        self.group_bias += step * error.sum(0)
        back *= 1 - h * h
        self.bias += step * back.sum(0)
        for k in range(len(NEIGHBOURS)):  # a word's own row moves at its own rate, not the batch's
            np.add.at(self.context[k], around[:, k], np.float32(0.1 * rate) * back)


def _softmax(x: np.ndarray) -> np.ndarray:
    # The hidden layer is bounded, so rows differ too little in size for one common shift to fail.
    x = np.exp(x - x.max())
    return x / (x @ np.ones(x.shape[1], x.dtype))[:, None]


def _log_share(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax of each row's chosen column."""
    x -= x.max()
    own = x[np.arange(len(x)), chosen]
    np.exp(x, out=x)
    return own - np.log(x @ np.ones(x.shape[1], x.dtype))


def _runs(group: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group and its stretch of a sorted column."""
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    return ((int(group[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word hash occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                word, n = np.unique(words(data, offsets).hash, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(docs: DataFrame, s: Settings = Settings()) -> Vocabulary:
    """The vocabulary of all texts of ``docs``."""
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs).checkpoint()
    top = counts.orderBy(F.desc("n"), "word").limit(s.groups ** 2 - s.shared).toArrow()
    frequent = top["word"].to_numpy().view(np.uint64)
    # Hashes are unsigned, and Spark's longs are not.
    shared_id = (F.pmod("word", F.lit(s.shared)) + F.when(F.col("word") < 0, (1 << 64) % s.shared).otherwise(0)) % s.shared
    totals = counts.groupBy(shared_id.alias("id")).agg(F.sum("n").alias("n")).toArrow()
    behind = np.zeros(s.shared, np.int64)
    behind[totals["id"].to_numpy()] = totals["n"].to_numpy()
    np.subtract.at(behind, (frequent % np.uint64(s.shared)).astype(np.int64), top["n"].to_numpy())
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    fitting = sizes["n"].to_numpy()[np.cumsum(sizes["words"].to_numpy()) <= s.held]
    least = int(fitting[-1]) if len(fitting) else np.iinfo(np.int64).max
    more = counts.where((F.col("n") >= least) & (F.col("n") > 1)).toArrow()
    held, at = np.unique(np.r_[frequent, more["word"].to_numpy().view(np.uint64)], return_index=True)
    held_log = np.log(np.r_[top["n"].to_numpy(), more["n"].to_numpy()][at]).astype(np.float32)
    rest = counts.where((F.col("n") < least) & (F.col("n") > 1)) if least > 2 else None
    return Vocabulary(frequent, held, held_log, np.log(np.maximum(behind, 1)), rest)


def _find(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted array, and whether it is there."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def _positions(data: np.ndarray, offsets: np.ndarray, known: np.ndarray, ranks: np.ndarray, s: Settings) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, with the id and the surrounding ids of each; past a text's ends stands an id of its own."""
    w = words(data, offsets)
    ids = (w.hash % np.uint64(s.shared)).astype(np.int64) + s.groups ** 2 - s.shared
    at, there = _find(w.hash, known)
    ids[there] = ranks[at[there]]
    around = np.full((len(ids), len(NEIGHBOURS)), s.groups ** 2)
    for k, gap in enumerate(NEIGHBOURS):
        here, there = (slice(-gap, None), slice(None, gap)) if gap < 0 else (slice(None, -gap), slice(gap, None))
        same = w.doc[here] == w.doc[there]
        around[here, k] = np.where(same, ids[there], s.groups ** 2)
    return w, ids, around


def fit(docs: DataFrame, s: Settings = Settings()) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary and the model's parameters, learnt from all texts of ``docs``."""
    context = docs.sparkSession.sparkContext
    vocabulary = read_vocabulary(docs, s)
    frequent = vocabulary.frequent
    order = np.argsort(frequent)
    flat = Model(s).flat
    for number in range(s.rounds):
        shared = context.broadcast((frequent[order], order, flat))

        def run(batches: Iterator[pa.RecordBatch], number: int = number, shared=shared) -> Iterator[pa.RecordBatch]:
            known, ranks, start = shared.value
            model, learnt = Model(s, start.copy()), 0
            for batch in batches:
                for _, _, data, offsets in text_slices(batch.column(0)):
                    _, ids, around = _positions(data, offsets, known, ranks, s)
                    masked = np.flatnonzero(mix(np.arange(len(ids)) * s.rounds + number) % np.uint64(s.mask_every) == 0)
                    for first in range(0, len(masked), s.batch):
                        rows = masked[first:first + s.batch]
                        model.learn(around[rows], ids[rows], s.rate)
                    learnt += len(masked)
            if learnt:
                parts = [p.tobytes() for p in np.array_split(model.flat, SLICES)]
                yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([learnt] * SLICES, pa.int64()), pa.array(parts)], ["slice", "n", "data"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, list] = {}
            for batch in batches:
                for key, table in by_key([batch], "slice"):
                    for n, data in zip(table["n"].to_pylist(), table["data"].to_pylist()):
                        held = total.setdefault(int(key), [0, 0.0])
                        held[0] += n
                        held[1] = held[1] + n * np.frombuffer(data, np.float32).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([(v / n).astype(np.float32).tobytes() for n, v in total.values()], pa.binary())], ["slice", "data"])

        parts = (docs.select("text").mapInArrow(run, "slice int, n long, data binary").repartition(SLICES, "slice")
                 .mapInArrow(average, "slice int, data binary").toArrow().sort_by("slice"))
        if len(parts):
            flat = np.frombuffer(b"".join(parts["data"].to_pylist()), np.float32)
    return vocabulary, flat


def _rest_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each text, by its hash ``_text``, the sum ``_rest`` of the log counts of its words in ``vocabulary.rest``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, _, data, offsets in text_slices(batch.column(1)):
                w = words(data, offsets)
                other = np.flatnonzero(~_find(w.hash, shared.value)[1])
                doc, word = w.doc[other], w.hash[other]
                _, at, times = np.unique(mix(word + mix(doc)), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first + doc[at]]), pa.array(word[at].view(np.int64)), pa.array(times)], ["_text", "word", "times"])

    found = docs.select(F.xxhash64("text").alias("_text"), "text").mapInArrow(run, "_text long, word long, times long")
    # Equal texts give equal rows, which count once.
    found = found.join(vocabulary.rest, "word").groupBy("_text", "word").agg(F.max(F.col("times") * F.log("n")).alias("part"))
    return found.groupBy("_text").agg(F.sum("part").alias("_rest"))


def score(docs: DataFrame, vocabulary: Vocabulary, flat: np.ndarray, s: Settings = Settings()) -> DataFrame:
    """``docs`` with ``n_words``, ``log_likelihood`` (sum over all words) and ``per_word`` (its mean).

    A word that the vocabulary lacks counts as one that occurs once in the corpus.
    A text without words, null included, has 0 words, likelihood 0 and no mean. Rows are scored one by
    one: repeated rows get equal scores, and other columns pass through, except existing ones of
    these names.
    """
    docs = docs.drop("n_words", "log_likelihood", "per_word")
    order, own = np.argsort(vocabulary.frequent), s.groups ** 2 - s.shared
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.frequent[order], order, flat, vocabulary.held, vocabulary.held_log, vocabulary.behind_log))
    at, names = docs.columns.index("text"), [*docs.columns, "n_words", "log_likelihood", "per_word"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks, values, held, held_log, behind_log = shared.value
        model = Model(s, values)
        for batch in batches:
            n, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, end, data, offsets in text_slices(batch.column(at)):
                w, ids, around = _positions(data, offsets, known, ranks, s)
                doc, rare = w.doc, np.flatnonzero(ids >= own)
                n[first:end] = np.bincount(doc, minlength=end - first)
                place, there = _find(w.hash[rare], held)
                share = -behind_log[ids[rare] - own]
                share[there] += held_log[place[there]]
                total[first:end] += np.bincount(doc[rare], share, end - first)
                for a in range(0, len(ids), 16_384):
                    part = slice(a, a + 16_384)
                    total[first:end] += np.bincount(doc[part], model.log_probability(around[part], ids[part]), end - first)
            mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n), pa.array(total), mean], names=names)

    added = [StructField("n_words", LongType()), StructField("log_likelihood", DoubleType()), StructField("per_word", DoubleType())]
    scored = docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))
    if vocabulary.rest is None:
        return scored
    whole = F.col("log_likelihood") + F.coalesce("_rest", F.lit(0.0))
    return (scored.withColumn("_text", F.xxhash64("text")).join(_rest_counts(docs, vocabulary), "_text", "left")
            .withColumns({"log_likelihood": whole, "per_word": F.when(F.col("n_words") > 0, whole / F.col("n_words"))}).select(*names))
