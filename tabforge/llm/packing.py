"""Packing token sequences of documents into fixed windows, in order.

Each task lays its documents end to end and chooses where to cut the stream into windows. The best
cuts minimise padding plus a penalty for each cut inside a document, less at a sentence end than
elsewhere. With positions in order, the cheapest start of the window that ends at a position is the
minimum over a sliding range, which a monotone queue keeps at hand, so the work is linear.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tabforge.llm.vocabularies import WordVocabulary, word_vocabulary

WINDOW = 4096
#: Padding tokens that a cut at a sentence end, or anywhere else in a document, is worth.
SENTENCE_CUT, HARD_CUT = 4, 64
HARD_STEP = 128
BLOCK_TOKENS = 1 << 20
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _places(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[list[int], list[int]]:
    """Positions where a window may end, in order, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int16)
    penalty[HARD_STEP::HARD_STEP] = HARD_CUT
    penalty[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalty[ends] = 0
    at = np.flatnonzero(penalty >= 0)
    return at.tolist(), penalty[at].tolist()


def cut(places: list[int], penalties: list[int], total: int, window: int, final: bool) -> list[int]:
    """Ends of the windows over a stream of ``total`` tokens, cheapest in padding plus penalties.

    Unless ``final``, what follows the last full window is left for the next block. At the end, the
    rest is either padded or cut into powers of two, which need no padding.
    """
    at, cost, came = [0], [0], [-1]
    queue = deque([0])
    for place, penalty in zip(places, penalties):
        if place == 0:
            continue
        while at[queue[0]] < place - window:
            queue.popleft()
        best = queue[0]
        total_cost = cost[best] + window - (place - at[best]) + penalty
        at.append(place)
        cost.append(total_cost)
        came.append(best)
        key = total_cost + place
        while queue and cost[queue[-1]] + at[queue[-1]] >= key:
            queue.pop()
        queue.append(len(at) - 1)

    def rest_cost(i: int) -> int:
        rest = total - at[i]
        return min(window - rest, HARD_CUT * (rest.bit_count() - 1)) if rest else 0

    i = len(at) - 1
    near = []
    while i >= 0 and at[i] >= total - window:
        near.append(i)
        i -= 1
    if final:
        i = min(near, key=lambda i: (cost[i] + rest_cost(i), -at[i]))
        rest = total - at[i]
        ends = []
        if rest and window - rest <= HARD_CUT * (rest.bit_count() - 1):
            ends = [total]
        else:
            while rest:
                rest -= 1 << (rest.bit_length() - 1)
                ends.append(total - rest)
    else:
        i, ends = min(near, key=lambda i: (cost[i] + at[i], -at[i])), []
    while i > 0:
        ends.insert(0, at[i])
        i = came[i]
    return ends


def pack_stream(docs: Iterator[tuple[int, bytes]], ends_sentence: np.ndarray, first_sequence: int, window: int = WINDOW,
                block: int = BLOCK_TOKENS) -> Iterator[tuple]:
    """Pieces of windows, as rows of ``SCHEMA``, from documents (doc_id, packed ids) in order."""
    held: list[tuple[int, int, np.ndarray, int]] = []  # doc_id, tokens before, ids, tokens of the document
    size, sequence = 0, first_sequence

    def flush(final: bool) -> Iterator[tuple]:
        nonlocal held, size, sequence
        ids = np.concatenate([h[2] for h in held])
        ends = np.cumsum([len(h[2]) for h in held])
        k, begin, used = 0, 0, 0  # the document at hand, the window's start, tokens handed out
        for end in cut(*_places(ids, ends, ends_sentence), len(ids), window, final):
            while used < end:
                doc_id, before, own, tokens = held[k]
                doc_begin = int(ends[k]) - len(own)
                stop = min(end, int(ends[k]))
                part = own[used - doc_begin:stop - doc_begin]
                yield doc_id, before + used - doc_begin, len(part), part.tobytes(), tokens, sequence, used - begin
                used = stop
                k += used == ends[k]
            sequence, begin = sequence + 1, end
        if k < len(held):
            doc_id, before, own, tokens = held[k]
            done = used - (int(ends[k]) - len(own))
            held = [(doc_id, before + done, own[done:], tokens), *held[k + 1:]]
        else:
            held = []
        size = len(ids) - used

    for doc_id, packed in docs:
        ids = np.frombuffer(packed, "<u4")
        held.append((doc_id, 0, ids, len(ids)))
        size += len(ids)
        if size >= block + window:
            yield from flush(False)
    if held:
        yield from flush(True)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """Tokenise ``text`` and pack the documents of each partition into windows, in stored order.

    Returns one row per piece: the document's ``start`` and ``length`` of the piece, its packed
    ``ids``, the document's token count, and the window and offset that hold it. Every document ends
    with ``end_id``, so a null or empty text is one piece of one token. Repeated rows are packed each;
    columns other than doc_id and text are not read.
    """
    with open(tokenizer_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary: WordVocabulary = word_vocabulary(shared.value)
        stream = ((i, vocabulary.encode(t or "") + end) for b in batches for i, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        rows, names = [], [c.split()[0] for c in SCHEMA.split(", ")]
        types = [pa.binary() if n == "ids" else pa.int64() for n in names]
        # A partition's windows are numbered from its own range, the same when a lost task runs again.
        for row in pack_stream(stream, vocabulary.ends_sentence, TaskContext.get().partitionId() << 40, window):
            rows.append(row)
            if len(rows) == 1_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
