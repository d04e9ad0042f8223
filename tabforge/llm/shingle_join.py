"""Documents linked by the Jaccard similarity of their word shingles, found by T-occurrence search.

Two sets that are similar enough share at least T shingles, so T - 1 of a set's inverted lists can be
put aside: a partner must still occur in one of the others. Putting the longest lists aside leaves
short ones, which hold little else than true relatives. The search runs in two steps:

1. *Families.* The postings of each set's lowest shingle hashes are counted, one range of shingles per
   task. Shingles of a single set link nothing. Each set then drops its longest lists, and sets that
   still share a list form a family. No link leaves a family.
2. *Links.* Within a family, the short lists of a set are merged to count shared shingles, candidates
   with enough of them are probed for the long lists by binary search, and the exact similarity
   decides. Sets that are already connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.grouping import PACKED, by_key, by_slot, pack_slots
from tabforge.llm.hashing import mix, shingle_sets
from tabforge.session import checkpoint_root

WIDTH = 5
#: Similarity in percent.
PERCENT = 80
#: Percent of a set's shingles that step 1 can put aside beyond what any link needs.
SPARE = 10
SLOT_POSTINGS = 500_000
#: Larger families are compared in blocks of this many sets.
BLOCK_SETS = 4_096
LONG_LIST = 32
_POSTING = np.dtype([("shingle", "<u8"), ("set", "<u8"), ("size", "<u4")])
_COUNTED = np.dtype([("shingle", "<u8"), ("set", "<u8"), ("size", "<u4"), ("length", "<u4")])


def set_id(shingles: np.ndarray) -> np.uint64:
    """A fingerprint of the whole set, whatever its order."""
    return mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0] if len(shingles) else np.uint64(0)


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal keys."""
    if not len(keys[0]):
        return np.zeros(0, int), np.zeros(0, int)
    start = np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)])
    return start, np.diff(np.r_[start, len(keys[0])])


def describe(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, number of distinct shingles and set fingerprint (null without words) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_id(s).astype(np.int64)) for s in shingle_sets(batch.column(1), width)]
            size = np.array([s[0] for s in sets], np.int64)
            ids = pa.array(np.array([s[1] for s in sets], np.int64), mask=size == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), ids], ["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _aside(size: np.ndarray, percent: int) -> np.ndarray:
    """How many lists a set can put aside in step 1 and still meet every partner in the others."""
    smallest = -(-size.astype(np.int64) * percent // 100)
    return smallest * SPARE // 100


def families(docs: DataFrame, slots: int, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Sets that may be linked, as edges (a, b) between set fingerprints."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                n = len(shingles)
                if n:
                    # A partner shares all but n - ceil(percent * n) of the set; the spare ones let long lists go.
                    lowest = shingles[:n + 1 - -(-n * percent // 100) + n * SPARE // 100]
                    rows = np.empty(len(lowest), _POSTING)
                    rows["shingle"], rows["set"], rows["size"] = lowest, set_id(shingles), n
                    held.append(rows)
                    count += len(rows)
                if count >= SLOT_POSTINGS:
                    rows = np.concatenate(held)
                    yield pack_slots((mix(rows["shingle"]) % np.uint64(slots)).astype(np.int32), rows)
                    held, count = [], 0
        if held:
            rows = np.concatenate(held)
            yield pack_slots((mix(rows["shingle"]) % np.uint64(slots)).astype(np.int32), rows)

    def measure(_: int, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows[np.lexsort((rows["set"], rows["shingle"]))]
        rows = rows[_runs(rows["shingle"], rows["set"])[0]]  # equal sets count once
        _, length = _runs(rows["shingle"])
        length = np.repeat(length, length)
        shared = length > 1
        out = np.empty(int(shared.sum()), _COUNTED)
        for name in _POSTING.names:
            out[name] = rows[name][shared]
        out["length"] = length[shared]
        yield pack_slots((mix(out["set"]) % np.uint64(slots)).astype(np.int32), out)

    def shorten(_: int, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows[np.lexsort((rows["shingle"], rows["length"], rows["set"]))]
        start, count = _runs(rows["set"])
        rank = np.arange(len(rows)) - np.repeat(start, count)
        rows = rows[rank < np.repeat(count - _aside(rows["size"][start], percent), count)]
        yield pack_slots((mix(rows["shingle"]) % np.uint64(slots)).astype(np.int32), rows)

    def meet(_: int, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = rows[np.lexsort((rows["set"], rows["shingle"]))]
        start, count = _runs(rows["shingle"])
        pairs = np.stack([rows["set"], np.repeat(rows["set"][start], count)], 1)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    counted = by_slot(docs.select("text").mapInArrow(postings, PACKED), slots, _POSTING, measure, PACKED)
    return by_slot(by_slot(counted, slots, _COUNTED, shorten, PACKED), slots, _COUNTED, meet, "a long, b long")


class Linked:
    """Which of some sets are connected by links."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


def similar(a: int, b: int, shared: int, percent: int = PERCENT) -> bool:
    return 100 * shared >= percent * (a + b - shared)


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each sorted shingle set, the first one that it is connected with by links (or itself)."""
    linked, leaders = Linked(len(sets)), []
    for i, own in enumerate(sets):  # most of a family is near its first members
        for j in leaders[:8]:
            if similar(len(own), len(sets[j]), len(np.intersect1d(own, sets[j], assume_unique=True)), percent):
                linked.join(i, j)
                break
        else:
            leaders.append(i)
    root = np.array([linked.find(i) for i in range(len(sets))])
    if (root == root[0]).all():
        return root.tolist()
    # Every link still missing has an end outside the largest component: search from those sets.
    largest = np.bincount(root).argmax()
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    sizes = np.array([len(s) for s in sets])
    for i in np.flatnonzero(root != largest).tolist():
        own, need = sets[i], -(-len(sets[i]) * percent // 100)
        start, end = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
        length = end - start
        by_length = np.argsort(length, kind="stable")
        aside = min(need - 1, int((length > LONG_LIST).sum()))
        short, long = by_length[:len(own) - aside], by_length[len(own) - aside:]
        short = short[length[short] > 1]
        if not len(short):
            continue
        merged = np.sort(np.concatenate([owner[a:b] for a, b in zip(start[short], end[short])]), kind="stable")
        at, count = _runs(merged)
        for j, shared in zip(merged[at].tolist(), count.tolist()):
            if shared + aside < need or j == i or 100 * min(sizes[i], sizes[j]) < percent * max(sizes[i], sizes[j]) or linked.find(i) == linked.find(j):
                continue
            # Lists of length 1 hold the set itself alone, so the short lists give the whole count outside the long ones.
            probe = np.searchsorted(sets[j], own[long])
            shared += int((sets[j][np.minimum(probe, len(sets[j]) - 1)] == own[long]).sum())
            if similar(len(own), len(sets[j]), shared, percent):
                linked.join(i, j)
    return [linked.find(i) for i in range(len(sets))]


def links(docs: DataFrame, described: DataFrame, family: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Links within families (node, component), as edges (a, b) that connect what is connected."""
    blocks = family.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = family.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A family of several blocks is compared block by block.
    tasks = placed.select(F.col("node").alias("set_id"), "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tasks = tasks.select("set_id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    one = described.where("doc_id is not null and set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(one.join(tasks, "set_id").groupBy("set_id", "doc_id").agg(F.collect_set("task").alias("tasks")), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table in by_key(batches, "task"):
            ids, sets = [], []
            for i, own in zip(table["set_id"].to_pylist(), shingle_sets(table["text"], width)):
                if set_id(own).astype(np.int64) == i:  # another row may share the doc_id
                    ids.append(i)
                    sets.append(own)
            edges = [(ids[i], ids[j]) for i, j in enumerate(link_sets(sets, percent)) if i != j] if sets else []
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (texts.select("set_id", "text", F.explode("tasks").alias("task")).repartition("task").sortWithinPartitions("task")
            .select("task", "set_id", "text").mapInArrow(run, "a long, b long"))


def join_similar(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Texts are compared by their distinct ``width``-word shingles, case of A-Z aside; a text with fewer
    words counts as one shingle, and texts without words (null, empty, blank) are linked with nothing.
    Rows with equal sets are linked, repeated rows included. A row without doc_id gets no component.
    Columns other than doc_id and text are not read.
    """
    checkpoint_root(docs.sparkSession)
    described = describe(docs, width).checkpoint()
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    slots = max(1, total * (100 - percent + SPARE) // 100 // SLOT_POSTINGS)
    family = connected_components(families(docs, slots, width, percent))
    linked = connected_components(links(docs, described, family, width, percent))
    grouped = (described.where("doc_id is not null and set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
               .join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return described.join(grouped.join(lowest, "component").select("set_id", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
