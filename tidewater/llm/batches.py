"""Arrow batches of bounded size for the functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

SLICE_BYTES = 8 << 20

# Bits of the map of wanted keys; its size does not grow with the data.
MAP_BITS = 1 << 24


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``limit`` bytes of the given
    text column; a longer text gets a slice of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: int = 1) -> list[str]:
    """The slice's texts as Python strings, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold all rows of their groups, from batches sorted by ``keys``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last group may go on in the next batch.
        last = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(batch.schema.get_field_index(key)).to_numpy()
            last |= column != column[-1]
        changed = np.flatnonzero(last)
        start = int(changed[-1]) + 1 if len(changed) else 0
        if waiting and not start:
            column_of = lambda b, k: b.column(b.schema.get_field_index(k))[0 if b is batch else b.num_rows - 1]
            if any(column_of(batch, k) != column_of(waiting[-1], k) for k in keys):
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting = []
        if start:
            yield pa.Table.from_batches([*waiting, batch.slice(0, start)]).combine_chunks()
            waiting = []
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def key_map(keys: DataFrame, column: str) -> np.ndarray:
    """Bit map of the integers in a column; look up ``key % MAP_BITS``.

    It may also hold keys that are not in the column, so what passes it needs
    an exact join, but large rows that nobody asks for are not shuffled.
    """
    place = F.pmod(column, F.lit(MAP_BITS)) + 1
    parts = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():
        size = len(row.bits)
        bits[(row.part - 1) * size:row.part * size] = np.frombuffer(row.bits, np.uint8)
    return np.packbits(np.unpackbits(bits, bitorder="little"))


def wanted(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the column that the bit map was made from."""
    place = keys % MAP_BITS
    return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def wanted_rows(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``keys``, filtered before they are shuffled."""
    shared = rows.sparkSession.sparkContext.broadcast(key_map(keys, column))
    place = rows.columns.index(column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(shared.value, batch.column(place).to_numpy())))

    return rows.mapInArrow(scan, rows.schema).join(keys.select(column).distinct(), column, "left_semi")
