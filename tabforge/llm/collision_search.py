"""Nearest neighbours by collision counting over single projections.

Rows are dealt into blocks. Each block keeps, for every random projection, its rows sorted by their
projected value. A query opens a window around its own value in each of these arrays and widens all
windows together, as if they were hash buckets of growing width. Rows that fall into the windows of
enough projections are verified by their exact distance. A query ends when its k-th distance lies
within the width that the windows have reached. The best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tabforge.llm.grouping import by_key
from tabforge.llm.vector_lists import matrix, of_common_length, usable


@dataclass(frozen=True)
class Settings:
    """``threshold``: share of the projections in which a row must meet the query to be verified.
    ``first``, ``growth`` and ``steps``: half width of the first windows in standard deviations of a
    projection, its factor per step, and the steps after which the windows take in everything."""

    projections: int = 48
    threshold: float = 0.55
    first: float = 0.4
    growth: float = 1.5
    steps: int = 5
    block_rows: int = 8_192
    seed: int = 7


class Block:
    """Sorted projections of some vectors, and the search over them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, s: Settings):
        self.ids, self.vectors, self.s = ids, vectors, s
        lines = np.random.default_rng(s.seed).standard_normal((vectors.shape[1], s.projections))
        self.lines = lines / np.linalg.norm(lines, axis=0)
        projected = (vectors @ self.lines).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.values = np.take_along_axis(projected, self.order, 1)
        self.widths = (float(projected.std(axis=1).mean()) or 1.0) * s.first * s.growth ** np.arange(s.steps)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, float, int]]:
        """Up to ``k`` (query id, distance, id) rows per query, the query's own row aside."""
        at = (queries @ self.lines).T
        # Window ends of every query, step and projection; the last step covers the whole block.
        low, high = (np.stack([np.stack([np.searchsorted(v, a + sign * w, side) for v, a in zip(self.values, at)]) for w in self.widths])
                     for sign, side in ((-1, "left"), (1, "right")))
        low = np.concatenate([low, np.zeros_like(low[:1])])
        high = np.concatenate([high, np.full_like(high[:1], len(self.ids))])
        # Projected on a random line, a distance shrinks by the root of the dimension on average.
        covered = [*(self.widths * np.sqrt(self.vectors.shape[1])), np.inf]
        for q, query_id in enumerate(query_ids.tolist()):
            for distance, row in self._nearest(query_id, queries[q], low[:, :, q].tolist(), high[:, :, q].tolist(), covered, k):
                yield query_id, distance, row

    def _nearest(self, query_id: int, query: np.ndarray, low: list, high: list, covered: list, k: int) -> list[tuple[float, int]]:
        n = len(self.ids)
        need = int(np.ceil(self.s.threshold * self.s.projections))
        hits, distance = np.zeros(n, np.int64), np.full(n, np.inf)
        verified = self.ids == query_id
        for step, radius in enumerate(covered):
            if step:
                new = [o[a:b] for o, a, b in zip(self.order, low[step], low[step - 1])] + [o[a:b] for o, a, b in zip(self.order, high[step - 1], high[step])]
            else:
                new = [o[a:b] for o, a, b in zip(self.order, low[0], high[0])]
            hits += np.bincount(np.concatenate(new), minlength=n)
            fresh = np.flatnonzero((hits >= need) & ~verified)
            verified[fresh] = True
            distance[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(1))
            if n > k and np.partition(distance, k - 1)[k - 1] <= radius:
                break
        best = np.lexsort((self.ids, distance))[:k]
        return [(d, i) for d, i in zip(distance[best].tolist(), self.ids[best].tolist()) if d < np.inf]


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10, s: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank from 1, vec_id, score (distance).

    Both tables have vec_id and embedding; other columns are not read. Distances are Euclidean, in
    double precision; ties go to the smaller vec_id, and a query does not find its own id. Vectors
    that are null, zero, not finite or of another length than most take no part, nor do rows without
    id. Equal vectors are found each; a repeated id counts once per query. Each block of about
    ``block_rows`` rows meets every query once, and holds one batch of queries at a time.
    """
    rows, queries = (t.select(F.col("vec_id").cast("long"), "embedding").where(usable("embedding") & F.col("vec_id").isNotNull()) for t in (rows, queries))
    rows, dimension = of_common_length(rows, "embedding")
    blocks = max(1, -(-rows.count() // s.block_rows))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(False))
    asked = queries.where(F.size("embedding") == dimension).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, at = [], None, None
        for batch in batches:
            for number, table in by_key([batch], "block"):
                if number != at:
                    held, block, at = [], None, number
                asks = table["asks"].to_numpy()
                held.append(table.filter(pa.array(~asks)))
                table = table.filter(pa.array(asks))
                if not len(table):
                    continue
                if block is None:  # the block's rows come first
                    own = pa.concat_tables(held)
                    block = Block(own["vec_id"].to_numpy(), matrix(own["embedding"]), s) if len(own) else None
                found = list(block.search(table["vec_id"].to_numpy(), matrix(table["embedding"]), k)) if block else []
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.int64())], ["query_id", "score", "vec_id"])

    found = dealt.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(run, "query_id long, score double, vec_id long")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
