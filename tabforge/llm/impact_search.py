"""Ranked search for query texts over all documents, by best positions in impact lists.

Documents are dealt into blocks. A block holds, for each term, its documents sorted by the term's
impact on their score. A query reads all lists of its terms from the top in parallel. Each document
met is looked up in the other lists at once, which gives its whole score, and marks its position
there as seen. The best position of a list is the end of its unbroken run of seen positions: what lies
beyond bounds the score of every document not met yet. Reading ends when that bound is strictly below
the k-th best score, so that ties are never cut. The best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tabforge.llm.grouping import by_key
from tabforge.llm.hashing import LOWER, SLICE_BYTES, span_hash, split_runs, text_slices
from tabforge.session import scratch_path

TERM = np.zeros(256, np.uint8)
TERM[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
BLOCK_POSTINGS = 2_000_000
FILTER_BITS = 22
_POSTINGS = "id long, n long, terms array<long>, counts array<long>"


def _pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row offsets of runs of texts; texts of many megabytes come cut between terms."""
    for first, _, data, offsets in text_slices(texts):
        start = 0
        while len(offsets) == 2 and len(data) - start > 2 * SLICE_BYTES:
            end = start + SLICE_BYTES
            while end < len(data) and TERM[data[end]]:
                end += 1
            yield first, data[start:end], np.array([0, end - start])
            start = end
        yield first, data[start:], offsets - np.minimum(offsets, start)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(values))


def count_terms(texts: DataFrame, kept: np.ndarray | None = None) -> DataFrame:
    """(id, n, terms, counts) of a table of (id, text): all terms of a text, and how often it has each.

    A term is a run of ASCII letters, digits and characters beyond ASCII, A-Z in lower case, named by
    a 64-bit hash. Texts without terms are left out. ``kept`` is a bitmap by the hashes' lowest bits;
    only terms whose bit is set are listed, while ``n`` always counts all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if kept is None else np.unpackbits(kept).view(bool)
        for batch in batches:
            n, rows, found = np.zeros(batch.num_rows, np.int64), [], []
            for first, data, offsets in _pieces(batch.column(1)):
                data = LOWER[data]
                doc, start, end = split_runs(TERM[data], offsets)
                n += np.bincount(doc + first, minlength=len(n))
                terms = span_hash(data, start, end).view(np.int64)
                if wanted is not None:
                    listed = wanted[terms & (len(wanted) - 1)]
                    doc, terms = doc[listed], terms[listed]
                rows.append(doc + first)
                found.append(terms)
            row, term = np.concatenate(rows or [n[:0]]), np.concatenate(found or [n[:0]])
            order = np.lexsort((term, row))
            row, term = row[order], term[order]
            new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])][:len(row)])
            filled = np.flatnonzero(n)
            lengths = np.bincount(row[new], minlength=len(n))[filled]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(filled)), pa.array(n[filled]), _lists(term[new], lengths),
                                              _lists(np.diff(np.r_[new, len(row)]), lengths)], ["id", "n", "terms", "counts"])

    return texts.toDF("id", "text").mapInArrow(run, _POSTINGS)


class Block:
    """The impact lists of some documents."""

    def __init__(self, n: np.ndarray, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray, documents: int, total: int):
        """``documents`` and ``total``: documents and terms of the whole corpus, for the length norm."""
        self.size = len(n)
        norm = 75 + 25 * n * documents // max(total, 1)
        doc = np.repeat(np.arange(len(n)), lengths)
        impact = 1_000_000_000 * counts // (1000 * counts + 12 * norm[doc])
        order = np.lexsort((-impact, terms))
        terms, self.doc, self.impact = terms[order], doc[order].astype(np.int32), impact[order]
        first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
        self.span = dict(zip(terms[first].tolist(), zip(first.tolist(), [*first[1:].tolist(), len(terms)])))
        self.lists: dict[int, tuple] = {}

    def _list(self, term: int) -> tuple | None:
        """Documents by falling impact, their impacts, the documents sorted, and the position of each."""
        if term not in self.lists and term in self.span:
            a, b = self.span[term]
            position = np.argsort(self.doc[a:b])
            self.lists[term] = self.doc[a:b], self.impact[a:b], self.doc[a:b][position], position
        return self.lists.get(term)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, step: int = 32) -> tuple[np.ndarray, np.ndarray, int]:
        """The ``k`` best documents with a score above 0, their scores, and how many were scored."""
        lists = [(own, w) for t, w in zip(terms.tolist(), weights.tolist()) if w > 0 and (own := self._list(t))]
        seen = [np.zeros(len(own[0]) + 1, bool) for own, _ in lists]
        at = [0] * len(lists)  # the first position of each list not seen yet
        known = np.zeros(self.size, bool)
        docs, scores, read = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while True:
            bound = sum(w * int(own[1][p]) for (own, w), p in zip(lists, at) if p < len(own[1]))
            if bound == 0 or (len(docs) == k and bound < scores[-1]):
                return docs, scores, read
            new = np.unique(np.concatenate([own[0][p:p + step] for (own, _), p in zip(lists, at)]))
            new = new[~known[new]]
            known[new] = True
            read += len(new)
            score = np.zeros(len(new), np.int64)
            for i, ((_, impact, by_doc, position), w) in enumerate(lists):
                there = np.minimum(np.searchsorted(by_doc, new), len(by_doc) - 1)
                held = by_doc[there] == new
                places = position[there[held]]
                score[held] += w * impact[places]
                seen[i][places] = True
                at[i] += int(np.argmin(seen[i][at[i]:]))
            docs, scores = np.r_[docs, new], np.r_[scores, score]
            top = np.lexsort((docs, -scores))[:k]
            docs, scores, step = docs[top], scores[top], step * 3 // 2


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """The ``k`` best documents of each query text: item_id, rank from 1, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are not read. A term's
    weight falls with the documents that hold it; a document's score sums weight times a saturating,
    length-normed share of its occurrences over the query's terms, repeats included, all in whole
    numbers. Equal scores rank by doc_id, null last. Texts that are null or have no term find nothing
    and are not found, nor are documents with a score of 0. Repeated documents rank each. The texts of
    one item_id are one query, of which a repeated text counts once.

    Documents are read once. Each block of about ``block_postings`` postings meets every query; a task
    holds one block and one batch of queries.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "impact-search")
    (count_terms(items.select("item_id", "text").distinct()).select("id", F.explode(F.arrays_zip("terms", "counts")).alias("of"))
     .groupBy("id", F.col("of.terms").alias("term")).agg(F.sum("of.counts").alias("count")).write.parquet(f"{folder}/asked"))
    asked = spark.read.parquet(f"{folder}/asked")
    count_terms(docs.select("doc_id", "text"), _bitmap(asked)).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    documents, total, size = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(1, -(-size // block_postings))

    holders = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2 * documents + 2) / (2 * F.col("df") + 1)))
    queries = (asked.join(holders, "term").groupBy("id").agg(F.collect_list(F.struct("term", (F.col("count") * weight).alias("weight"))).alias("of"))
               .select("id", F.lit(0).cast("long").alias("n"), F.col("of.term").alias("terms"), F.col("of.weight").alias("counts")))
    dealt = postings.select("*", F.pmod(F.xxhash64("id", "terms"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"))
    everywhere = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, ids, at = [], None, None, None
        for batch in batches:
            for number, table in by_key([batch], "block"):
                if number != at:
                    held, block, at = [], None, number
                asks = table["asks"].to_numpy()
                held.append(table.filter(pa.array(~asks)))
                table = table.filter(pa.array(asks))
                if not len(table):
                    continue
                if block is None:  # the block's documents come first
                    own = pa.concat_tables(held)
                    own, held = own.take(pc.sort_indices(own, [("id", "ascending")], null_placement="at_end")).combine_chunks(), []
                    ids, block = own["id"], Block(own["n"].to_numpy(), *_flat(own), documents, total)
                lengths, terms, weights = _flat(table)
                for item, a, b in zip(table["id"], np.cumsum(lengths) - lengths, np.cumsum(lengths)):
                    best, scores, _ = block.best(terms[a:b], weights[a:b], k)
                    yield pa.RecordBatch.from_arrays([pa.repeat(item, len(best)), ids.take(pa.array(best)).combine_chunks(), pa.array(scores)], ["item_id", "doc_id", "score"])

    found = dealt.unionByName(everywhere).repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(run, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _bitmap(asked: DataFrame) -> np.ndarray:
    """Which of 2**FILTER_BITS groups of terms hold one that is asked for: of one size for any number."""
    groups = asked.select(F.col("term").bitwiseAND((1 << FILTER_BITS) - 1).alias("g")).distinct().toArrow()["g"].to_numpy()
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[groups] = True
    return np.packbits(bits)


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms per row, and the terms and counts of all rows."""
    terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
    return pc.list_value_length(terms).to_numpy(zero_copy_only=False), terms.flatten().to_numpy(), counts.flatten().to_numpy()
