"""Byte-level BPE encoding of whole texts in overlapping chunks, and decoding.

A text is split into pre-tokens chunk by chunk. A chunk may start inside a pre-token, so its first
boundaries can be wrong; neighbouring chunks overlap, and from the first boundary on which both
agree they agree for good, since a match depends only on what follows it. The chunks are stitched
there, and the pieces between stitches are then encoded by themselves. Very long texts have their
chunks split in different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tabforge.llm.vocabularies import ByteVocabulary, byte_vocabulary

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
#: Longer texts are split into pre-tokens by several tasks.
SPREAD_CHARS = 1_000_000
#: A boundary this close to a chunk's end may move once the following characters are known.
_UNSURE = 3


def boundaries(chunk: str, vocabulary: ByteVocabulary) -> list[int]:
    """Where the pre-tokens of a chunk begin and end, counted from its start."""
    return [0, *accumulate(map(len, vocabulary.split(chunk)))]


def stitch(text: str, found: list[list[int]], size: int, vocabulary: ByteVocabulary) -> list[str]:
    """Cut ``text`` at pre-token boundaries on which neighbouring chunks agree.

    ``found`` holds each chunk's boundaries. Cuts stand behind a visible character, where a piece
    splits the same by itself as within the text. Where two chunks never agree, as inside one very
    long word, their stretch of text stays one piece.
    """
    cuts, trusted = [0], found[0]
    for k in range(1, len(found)):
        start, before = k * size, (k - 1) * size
        sure = {before + b for b in trusted[:-1] if before + b <= before + trusted[-1] - _UNSURE}
        cut = next((start + b for b in found[k] if start + b in sure and not text[start + b - 1].isspace()), None)
        if cut is not None and cut > cuts[-1]:
            cuts.append(cut)
            trusted = found[k][found[k].index(cut - start):]
        else:  # what this chunk found may be off: go on from the last cut
            trusted = [cuts[-1] - start + b for b in boundaries(text[cuts[-1]:start + found[k][-1]], vocabulary)]
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def chunks(text: str, size: int, overlap: int) -> list[str]:
    return [text[a:a + size + overlap] for a in range(0, max(1, len(text)), size)]


def encode_text(text: str, vocabulary: ByteVocabulary, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> bytes:
    """Ids of a text, packed as 32-bit integers."""
    if len(text) <= size:
        return vocabulary.encode(text)
    found = [boundaries(c, vocabulary) for c in chunks(text, size, overlap)]
    return b"".join(map(vocabulary.encode, stitch(text, found, size, vocabulary)))


def encode(docs: DataFrame, ranks_file: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
           spread: int = SPREAD_CHARS) -> DataFrame:
    """``docs`` with ``ids``, the packed token ids of ``text``, by the ranks in ``ranks_file``.

    A null text counts as empty and has no ids. Rows are encoded one by one, so repeated rows get
    equal ids; other columns pass through, except an existing ``ids``. An empty table stays empty.
    """
    with open(ranks_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("ids")
    at, schema = docs.columns.index("text"), StructType([*docs.schema.fields, StructField("ids", BinaryType())])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(shared.value)
        for batch in batches:
            ids = [encode_text(t or "", vocabulary, size, overlap) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], schema=pa.schema([*batch.schema, ("ids", pa.binary())]))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(shared.value)
        for batch in batches:
            found = [boundaries(c, vocabulary) for c in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["_row", "_chunk", "_found"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(shared.value)
        for batch in batches:
            found = batch.column(batch.num_columns - 1).to_pylist()
            ids = [b"".join(map(vocabulary.encode, stitch(t, [x["_found"] for x in f], size, vocabulary))) for t, f in zip(batch.column(at).to_pylist(), found)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], schema=pa.schema([*list(batch.schema)[:-1], ("ids", pa.binary())]))

    long = F.coalesce(F.length("text"), F.lit(0)) > spread
    apart = docs.where(long).withColumn("_row", F.monotonically_increasing_id())
    cut = (apart.select("_row", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / size).cast("int"))).alias("_chunk"))
           .select("_row", "_chunk", F.expr(f"substring(text, _chunk * {size} + 1, {size + overlap})").alias("_part"))
           .repartition("_row", "_chunk"))
    found = (cut.mapInArrow(split, "_row long, _chunk int, _found array<int>").groupBy("_row")
             .agg(F.sort_array(F.collect_list(F.struct("_chunk", "_found"))).alias("_found")))
    rejoined = apart.join(found, "_row").select(*docs.columns, "_found").mapInArrow(join, schema)
    return docs.where(~long).mapInArrow(whole, schema).unionByName(rejoined)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with ``bytes``, the raw bytes that the packed ``ids`` stand for; null ids give none."""
    with open(ranks_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())
    encoded = encoded.drop("bytes")
    at, schema = encoded.columns.index("ids"), StructType([*encoded.schema.fields, StructField("bytes", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(shared.value)
        for batch in batches:
            out = [vocabulary.decode(i or b"") for i in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], schema=pa.schema([*batch.schema, ("bytes", pa.binary())]))

    return encoded.mapInArrow(run, schema)
