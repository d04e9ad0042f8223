"""Removal of passages that repeat across documents, found as chunks of lines.

At every line starts a chunk, the fewest whole lines from there that have enough words, and at every
line ends one. Whatever stands around a shared passage, all chunks within it are shared, and together
they are the whole passage. Paragraphs are chunks of their own, so that a short line that customarily
follows one stays; short lines between two shared paragraphs go with them. A rolling hash gives each chunk's key, so overlapping chunks cost no more
than separate ones. A chunk that occurs more than once stays at its first place, by doc_id and
position. Neighbouring chunks with the same first document are joined, and go once their bytes are
found equal to those kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabforge.llm.hashing import SPACE, mix, span_hash, split_runs, text_slices
from tabforge.session import checkpoint_root

#: Passages with fewer words are left alone: short lines repeat by chance or by custom.
MIN_WORDS = 20
#: A line of this many words is a paragraph.
PARAGRAPH_WORDS = 25


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first and last byte (exclusive) of each chunk, in reading order."""
    doc, start, end = split_runs((~SPACE[data]).view(np.uint8), offsets)
    if not len(doc):
        return doc, start, end
    line = np.cumsum(data == ord("\n"))[start]
    first = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (doc[1:] != doc[:-1])])
    n, before = len(first), np.r_[first, len(doc)]  # lines with words, and the words before each
    a = np.r_[np.arange(n), np.searchsorted(before, before[1:] - MIN_WORDS, "right") - 1]
    b = np.r_[np.searchsorted(before, first + MIN_WORDS), np.arange(1, n + 1)]
    inside = (a >= 0) & (b <= n)
    a, b = a[inside], b[inside]
    paragraph = np.diff(before) >= PARAGRAPH_WORDS
    so_far = np.r_[0, np.cumsum(paragraph)]
    single = (so_far[a] == so_far[b]) | (b - a == 1)
    # From one paragraph to the next, if the lines between are too few for a chunk.
    at = np.flatnonzero(paragraph)
    near = (np.diff(at) > 1) & (before[at[1:]] - before[at[:-1] + 1] < MIN_WORDS)
    a, b = np.r_[a[single], at[:-1][near]], np.r_[b[single], at[1:][near] + 1]
    same = doc[before[a]] == doc[before[b] - 1]
    a, b = np.divmod(np.unique(a[same] * (n + 1) + b[same]), n + 1)
    return doc[before[a]], start[before[a]], end[before[b] - 1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for row, _, data, offsets in text_slices(batch.column(2)):
            doc, start, end = chunks(data, offsets)
            key = span_hash(data, start, end)
            # A chunk that overlaps its own first place, as in a run of equal lines, is no second one.
            _, first, own = np.unique(mix(key + mix(doc)), return_index=True, return_inverse=True)
            first = first[own]
            apart = (first == np.arange(len(doc))) | (start >= end[first])
            doc, start, end, key = doc[apart], start[apart], end[apart], key[apart]
            columns = [ids[row + doc], versions[row + doc], start - offsets[doc], end - start, key.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "version", "start", "size", "chunk"])


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping chunks of a document that also overlap in the document kept, as one span."""
    names = ["doc_id", "version", "start", "size", "first_doc", "first_version", "first_start"]
    for batch in batches:
        rows = []
        for doc_id, version, found in zip(*(c.to_pylist() for c in batch.columns)):
            last, end = None, 0
            for first_doc, first_version, shift, start, size in sorted(tuple(f.values()) for f in found):
                if last == (first_doc, first_version, shift) and start <= end:
                    end = max(end, start + size)
                    rows[-1][3] = end - rows[-1][2]
                else:
                    last, end = (first_doc, first_version, shift), start + size
                    rows.append([doc_id, version, start, size, first_doc, first_version, start + shift])
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _without(text: str, spans: list[dict]) -> str:
    """``text`` without the lines that the spans (in bytes) cover."""
    data, kept, at = text.encode(), [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        start, end = span["start"], span["start"] + span["size"]
        kept.append(data[at:data.rfind(b"\n", 0, start) + 1])
        at = max(at, data.find(b"\n", end) + 1 or len(data))
    return b"".join([*kept, data[at:]]).decode()


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Spans (start, size in bytes) of ``docs`` (doc_id, version, text) that repeat an earlier one."""
    checkpoint_root(docs.sparkSession)
    found = docs.mapInArrow(_cut, "doc_id long, version long, start long, size long, chunk long")
    place = F.struct("doc_id", "version", "start")
    first = found.groupBy("chunk").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.struct(F.col("first.doc_id").alias("first_doc"), F.col("first.version").alias("first_version"),
                     (F.col("first.start") - F.col("start")).alias("shift"), "start", "size")
    spans = (found.join(first, "chunk").where(place != F.col("first")).groupBy("doc_id", "version").agg(F.collect_list(again).alias("found"))
             .mapInArrow(_join_neighbours, "doc_id long, version long, start long, size long, first_doc long, first_version long, first_start long").checkpoint())
    source = ["first_doc", "first_version", "first_start", "size"]
    kept = spans.select(*source).distinct().select(F.col("first_doc").alias("doc_id"), F.col("first_version").alias("version"), F.col("first_start").alias("start"), *source, F.lit(True).alias("kept"))
    marks = (spans.select("doc_id", "version", "start", *source, F.lit(False).alias("kept")).union(kept)
             .groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", *source, "kept")).alias("marks")))
    texts = (docs.join(marks, ["doc_id", "version"]).select("doc_id", "version", F.col("text").cast("binary").alias("data"), F.explode("marks").alias("m"))
             .select("doc_id", "version", "m.*", F.expr("substring(data, int(m.start + 1), int(m.size))").alias("body")))
    kept = texts.where("kept").select(*source, F.col("body").alias("kept_body")).dropDuplicates(source)
    return texts.where("not kept").join(kept, source).where("body = kept_body").select("doc_id", "version", "start", "size")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages in ``text``, and with ``removed_chars``, the characters taken out.

    The first place of a passage is the one with the smallest doc_id, then the earliest. Repeated rows of
    one doc_id and text are one document. Null and empty texts, and rows without doc_id, stay as they
    are. Other columns pass through, except an existing ``removed_chars``.
    """
    docs = docs.drop("removed_chars")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null and text is not null")
    spans = (repeated_chunks(keyed).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "size")).alias("_spans"))
             .select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "_spans"))
    joined = docs.join(spans, (docs["doc_id"].cast("long") == F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_version")), "left").drop("_doc", "_version")
    names = [*docs.columns, "removed_chars"]
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            new = [_without(t, s) if s else t for t, s in zip(texts, spans)]
            gone = [len(t or "") - len(n or "") for t, n in zip(texts, new)]
            columns = [pa.array(new, c.type) if i == at else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(gone, pa.int64())], names=names)

    return joined.mapInArrow(run, StructType([*docs.schema.fields, StructField("removed_chars", LongType())]))
