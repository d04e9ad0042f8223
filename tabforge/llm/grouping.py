"""Numpy columns sent between tasks in packed form, and rows of one key read as one table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "slot int, data binary"


def pack_slots(slot: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """One row per slot with the records of a structured array that belong to it."""
    order = np.argsort(slot, kind="stable")
    slot, rows = slot[order], rows[order]
    cuts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]]) if len(slot) else np.zeros(0, int)
    data = [rows[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(slot)])]
    return pa.RecordBatch.from_arrays([pa.array(slot[cuts].astype(np.int32)), pa.array(data, pa.binary())], ["slot", "data"])


def by_slot(packed: DataFrame, slots: int, dtype: np.dtype, work: Callable[[int, np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Bring the records of each slot together and run ``work(slot, records)`` on them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, table in by_key(batches, "slot"):
            yield from work(slot, np.frombuffer(b"".join(table["data"].to_pylist()), dtype))

    return packed.repartition(slots, "slot").sortWithinPartitions("slot").mapInArrow(run, schema)


def by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each value of ``key``, one table at a time, from batches sorted by it."""
    held, value = [], None
    for batch in batches:
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
        for a, b in zip(cuts, [*cuts[1:], len(keys)]):
            if held and keys[a] != value:
                yield value, pa.Table.from_batches(held)
                held = []
            value = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield value, pa.Table.from_batches(held)
