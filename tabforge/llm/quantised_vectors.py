"""Near-duplicate vectors by product quantisation with coarse inverted lists.

Unit vectors are filed under their nearest coarse centre, and what is left of them is coded by the
nearest centres of a few subspaces. A vector looks for neighbours in every list that one within the
search radius could be filed under. There, table lookups give its distance to each code; with the
stored error of a code, that bounds the true distance from below, so no neighbour is lost. What
remains is compared exactly. Equal vectors are compared once and counted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.grouping import by_key
from tabforge.llm.shingle_join import Linked
from tabforge.llm.vector_lists import matrix, of_common_length, usable
from tabforge.session import checkpoint_root


@dataclass(frozen=True)
class Settings:
    """``sample``: about how many vectors the centres are fitted on; every vector is filed and coded.
    Lists longer than ``part_rows`` are split."""

    lists: int = 16
    subspaces: int = 8
    codes: int = 64
    sample: int = 8_000
    rounds: int = 6
    part_rows: int = 4_096
    seed: int = 3


def centres(points: np.ndarray, k: int, rounds: int, seed: int) -> np.ndarray:
    """``k`` means of some points, fewer when there are fewer points."""
    rng = np.random.default_rng(seed)
    c = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = nearest(points, c)
        total = np.zeros_like(c)
        np.add.at(total, own, points)
        count = np.bincount(own, minlength=len(c))[:, None]
        c = np.where(count > 0, total / np.maximum(count, 1), c)
    return c


def nearest(points: np.ndarray, c: np.ndarray) -> np.ndarray:
    return ((c ** 2).sum(1) - 2 * points @ c.T).argmin(1)


class Codebook:
    """Coarse centres and subspace centres of the residuals."""

    def __init__(self, sample: np.ndarray, s: Settings):
        self.coarse = centres(sample, s.lists, s.rounds, s.seed)
        rest = sample - self.coarse[nearest(sample, self.coarse)]
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(s.subspaces, sample.shape[1]))
        self.fine = [centres(rest[:, cut], s.codes, s.rounds, s.seed) for cut in self.cuts]

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subspace codes of residuals, and the distance between each residual and its code."""
        codes = np.stack([nearest(rest[:, cut], f) for cut, f in zip(self.cuts, self.fine)], 1)
        coded = np.concatenate([f[codes[:, i]] for i, f in enumerate(self.fine)], 1)
        return codes, np.linalg.norm(rest - coded, axis=1)

    def probes(self, points: np.ndarray, radius: float) -> list[np.ndarray]:
        """Lists that may hold a neighbour within ``radius``, for each point.

        A neighbour filed under another centre lies beyond the plane halfway between that centre and
        the point's own, so the point is at most ``radius`` away from that plane.
        """
        far = ((points[:, None] - self.coarse[None]) ** 2).sum(2)
        own = far.argmin(1)
        apart = np.linalg.norm(self.coarse[own][:, None] - self.coarse[None], axis=2)
        return [np.flatnonzero(row) for row in far - far[np.arange(len(points)), own][:, None] <= 2 * radius * apart + 1e-9]

    def candidates(self, queries: np.ndarray, centre: int, codes: np.ndarray, error: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member of a list) that may lie within ``radius``, by table lookups."""
        rest = queries - self.coarse[centre]
        squared = np.zeros((len(queries), len(codes)), np.float32)
        for i, (cut, f) in enumerate(zip(self.cuts, self.fine)):
            table = (f ** 2).sum(1) - 2 * rest[:, cut] @ f.T + (rest[:, cut] ** 2).sum(1)[:, None]
            squared += table.astype(np.float32)[:, codes[:, i]]
        return np.nonzero(squared <= ((radius + error + 1e-3) ** 2).astype(np.float32))


QUERY_BATCH = 256


def _compare(batches: Iterator[pa.RecordBatch], book: Codebook, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of the vectors that ask a list, as (a, null, number of vectors), and edges (a, b) that connect them."""
    radius, at = float(np.sqrt(2 - 2 * cosine)), None
    for batch in batches:
        for task, table in by_key([batch], "task"):
            if task != at:
                at, held, filed = task, [], None
            asks = table["asks"].to_numpy()
            held.append(table.filter(pa.array(~asks)))
            table = table.filter(pa.array(asks))
            if not len(table):
                continue
            if filed is None:  # the list's own vectors come first
                filed = pa.concat_tables(held)
                if not len(filed):
                    continue
                ids, copies, centre = filed["vec_id"].to_numpy(), filed["copies"].to_numpy(), filed["list"][0].as_py()
                vectors = matrix(filed["embedding"])
                norms = np.linalg.norm(vectors, axis=1)
                codes, error = book.encode(vectors / norms[:, None] - book.coarse[centre])
                linked, place = Linked(len(ids)), {}
            if not len(filed):
                continue
            ask_ids, asked = table["vec_id"].to_numpy(), matrix(table["embedding"])
            ask_norms = np.linalg.norm(asked, axis=1)
            number, edges = np.zeros(len(ask_ids), np.int64), []
            for first in range(0, len(asked), QUERY_BATCH):
                part = slice(first, first + QUERY_BATCH)
                q, m = book.candidates(asked[part] / ask_norms[part, None], centre, codes, error, radius)
                q += first
                for some in np.array_split(np.arange(len(q)), len(q) // 100_000 + 1):
                    i, j = q[some], m[some]
                    near = (np.einsum("ij,ij->i", asked[i], vectors[j]) / (ask_norms[i] * norms[j]) >= cosine) & (ask_ids[i] != ids[j])
                    i, j = i[near], j[near]
                    number += np.bincount(i, copies[j], len(number)).astype(np.int64)
                    # One edge per vector and linked group of the list is enough to connect them.
                    for a, b in zip(i.tolist(), j.tolist()):
                        if (known := place.get(ask_ids[a])) is None:
                            place[ask_ids[a]] = b
                            edges.append((ask_ids[a], ids[b]))
                        elif linked.find(known) != linked.find(b):
                            linked.join(known, b)
                            edges.append((ask_ids[a], ids[b]))
            some = np.flatnonzero(number)
            a = np.concatenate([ask_ids[some], np.array([e[0] for e in edges], np.int64)])
            b = pa.array([None] * len(some) + [e[1] for e in edges], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(np.r_[number[some], np.zeros(len(edges), np.int64)])], ["a", "b", "n"])


def link_near(rows: DataFrame, cosine: float = 0.93, s: Settings = Settings()) -> DataFrame:
    """Links between vectors of equal ``label`` with at least the given cosine.

    ``rows`` has vec_id, embedding and label; other columns are not read. Returns for each row its
    vec_id, ``n_links`` (other rows linked directly, copies included), ``component_id`` (smallest
    vec_id reachable by links) and ``kept`` (whether it is that one). Vectors that are null, zero, not
    finite or of another length than most, and those without label, are linked with nothing. Of a
    repeated vec_id each row counts.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", "label")
    fit, dimension = of_common_length(rows.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()), "embedding")
    if not dimension:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    same = [F.xxhash64("label", "embedding").alias("same"), F.xxhash64("embedding", "label").alias("same2")]
    single = fit.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")).checkpoint()
    share = min(1.0, s.sample / max(1, single.count()))
    sample = matrix(single.where(F.pmod(F.xxhash64("vec_id", F.lit("fit")), F.lit(1_000_000)) <= int(share * 1_000_000)).orderBy("vec_id").select("embedding").toArrow()["embedding"])
    if not len(sample):
        sample = matrix(single.orderBy("vec_id").limit(s.sample).select("embedding").toArrow()["embedding"])
    book = rows.sparkSession.sparkContext.broadcast(Codebook(sample / np.linalg.norm(sample, axis=1)[:, None], s))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1_000):
                part = batch.slice(first, 1_000)
                v = matrix(part.column(1))
                v /= np.linalg.norm(v, axis=1)[:, None]
                probes = book.value.probes(v, float(np.sqrt(2 - 2 * cosine)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(nearest(v, book.value.coarse).astype(np.int32)), pa.array([p.tolist() for p in probes], pa.list_(pa.int32()))], ["vec_id", "own", "probes"])

    placed = single.join(single.select("vec_id", "embedding").mapInArrow(place, "vec_id long, own int, probes array<int>"), "vec_id").checkpoint()
    parts = placed.groupBy("label", F.col("own").alias("list")).agg(F.ceil(F.count("*") / s.part_rows).cast("int").alias("parts"))
    filed = (placed.withColumnRenamed("own", "list").join(parts, ["label", "list"])
             .withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"), "asks": F.lit(False)}))
    asked = (placed.withColumn("list", F.explode("probes")).join(parts, ["label", "list"])
             .withColumns({"part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "asks": F.lit(True)}))
    columns = [F.xxhash64("label", "list", "part").alias("task"), "asks", "vec_id", "copies", "list", "embedding"]
    found = (filed.select(*columns).union(asked.select(*columns)).repartition("task").sortWithinPartitions("task", "asks")
             .mapInArrow(lambda batches: _compare(batches, book.value, cosine), "a long, b long, n long").checkpoint())
    number = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    component = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    groups = (single.select("same", "same2", F.col("vec_id").alias("first"), "copies").join(number, "first", "left").join(component, "first", "left")
              .select("same", "same2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("component")))
    members = fit.select("vec_id", *same).join(groups, ["same", "same2"]).select("vec_id", "n", "component")
    rest = rows.where(~(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") == dimension)))
    return members.select("vec_id", F.col("n").cast("long").alias("n_links"), F.col("component").alias("component_id")).union(
        rest.select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
