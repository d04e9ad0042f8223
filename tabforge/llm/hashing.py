"""Word splitting and hashing of whole Arrow text columns with numpy, a megabyte at a time.

A word's hash is a polynomial over its bytes modulo 2**64, read off one running sum over the
text, so the cost per byte is a handful of vector operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of several texts in reading order: text number, byte span and hash of each."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        values = np.full(max(n, SLICE_BYTES), base, np.uint64)
        values[0] = 1
        have = _powers[base] = np.cumprod(values)
    return have[:n]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields first row, end row, the run's bytes and its row offsets. A null text counts as empty; a
    text longer than the limit is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def span_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span of ``data``; equal bytes give equal hashes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=total[1:])
    inverse = _power(_INVERSE, len(data) + 1)
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def split_runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of equal non-zero ``kind`` that stay within one text: text number, start and end."""
    if not len(kind):
        return (np.zeros(0, np.int64),) * 3
    edge = np.zeros(len(kind) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    edge[[0, -1]] = True
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    real = kind[start] != 0
    start, end = start[real], end[real]
    return np.searchsorted(offsets, start, "right") - 1, start, end


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words separated by ASCII white space, A-Z in lower case."""
    data = LOWER[data]
    doc, start, end = split_runs((~SPACE[data]).view(np.uint8), offsets)
    return Words(doc, start, end, span_hash(data, start, end))


def window_hash(parts: list[np.ndarray]) -> np.ndarray:
    """Hash of each tuple of neighbouring word hashes, order included."""
    out = np.zeros(len(parts[0]), np.uint64)
    for i, part in enumerate(parts):
        out = mix(out + part * np.uint64(2 * i + 3))
    return out


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order.

    A shingle is ``width`` consecutive words; a text with fewer words has its whole sequence as one,
    a text without words none.
    """
    for _, _, data, offsets in text_slices(texts):
        w = words(data, offsets)
        bounds = np.searchsorted(w.doc, np.arange(len(offsets)))
        n = max(0, len(w.hash) - width + 1)
        rolled = window_hash([w.hash[i:i + n] for i in range(width)])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                yield window_hash([w.hash[i:i + 1] for i in range(a, b)]) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)
