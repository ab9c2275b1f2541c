"""Calling a user function on every window's rows.

The rows of each (keys, window) group are brought together by one shuffle
and sorted inside each partition; a single Python pass per partition then
finds the group boundaries and hands every group, in order, to the user
function.  There is no Python call setup per group, and a group never needs
more memory than its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from tidewater.operators.ordering import DEFAULT_ROWS_PER_BLOCK, with_blocks_of_big_keys

# fn(key, (window_start, window_end), rows) -> rows as tuples in schema order;
# rows is a pandas frame, or a dict of NumPy arrays with ``arrays=True``.
WindowFunction = Callable[[tuple, tuple, "pd.DataFrame | dict[str, np.ndarray]"], Iterable[tuple]]
# merge(earlier, later) -> one result for the rows of both.
Merge = Callable[[tuple, tuple], tuple]


def apply_per_window(df: DataFrame, keys: Sequence[str], window: Sequence[str], order_by: Sequence[str],
                     fn: WindowFunction, schema: str, arrays: bool = False) -> DataFrame:
    """Call ``fn(key, (window_start, window_end), rows)`` once per key and
    window, with the group's rows sorted by ``order_by``; the tuples it
    returns, in ``schema`` order, form the result.

    ``rows`` is a pandas frame, or with ``arrays`` a dict of NumPy array
    slices per column, which costs far less per group when windows are small.
    """
    group = list(keys) + list(window)
    names = [f.name for f in StructType.fromDDL(schema).fields]

    # Nested so that the executors receive it with the function, by value.
    def _boundaries(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
        change = np.zeros(len(pdf), dtype=bool)
        change[0] = True
        for c in cols:
            arr = pdf[c].to_numpy()
            change[1:] |= arr[1:] != arr[:-1]
        return np.flatnonzero(change)

    def call(pdf: pd.DataFrame):
        starts = _boundaries(pdf, group)
        ends = np.append(starts[1:], len(pdf))
        cols = [pdf[c].to_numpy() for c in group]
        columns = {c: pdf[c].to_numpy() for c in pdf.columns} if arrays else None
        out: list[tuple] = []
        for s, e in zip(starts.tolist(), ends.tolist()):
            key = tuple(col[s] for col in cols[:len(keys)])
            bounds = tuple(col[s] for col in cols[len(keys):])
            rows = {c: a[s:e] for c, a in columns.items()} if arrays else pdf.iloc[s:e]
            out.extend(fn(key, bounds, rows))
        if out:
            yield pd.DataFrame.from_records(out, columns=names)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = _boundaries(pdf, group)[-1]
            carry = pdf.iloc[last:]
            if last:
                yield from call(pdf.iloc[:last])
        if carry is not None and len(carry):
            yield from call(carry)

    return (df.repartition(*group)
              .sortWithinPartitions(*group, *order_by)
              .mapInPandas(run, schema))


def summarize_per_window(df: DataFrame, keys: Sequence[str], window: Sequence[str], order_by: Sequence[str],
                         fn: WindowFunction, merge: Merge, schema: str,
                         rows_per_part: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Call ``fn`` as ``apply_per_window`` does with ``arrays``, for functions
    that return one row and whose results for neighbouring parts can be merged.

    A window with more than ``rows_per_part`` rows is cut into parts along
    ``order_by`` that different tasks summarise.  ``merge`` then joins the few
    results of a window, in order.  Smaller windows are handed over whole.
    """
    group = [*keys, *window]
    parts = with_blocks_of_big_keys(df, group, order_by[0], rows_per_part, "_tw_part")
    if parts is None:
        return apply_per_window(df, keys, window, order_by, fn, schema, arrays=True)
    names = [f.name for f in StructType.fromDDL(schema).fields]
    held = ", ".join(f"_tw_g{i} {df.schema[c].dataType.simpleString()}" for i, c in enumerate(group))
    width, bounds_width = len(names), len(window)

    def part_of(key: tuple, bounds: tuple, rows: dict) -> Iterable[tuple]:
        for result in fn(key, bounds[:bounds_width], rows):
            yield *result, *key, *bounds

    def joined(key: tuple, bounds: tuple, rows: dict) -> Iterable[tuple]:
        results = list(zip(*[rows[name].tolist() for name in names]))
        whole = results[0]
        for later in results[1:]:
            whole = merge(whole, later)
        yield whole[:width]

    partial = apply_per_window(parts, keys, [*window, "_tw_part"], order_by, part_of,
                               f"{schema}, {held}, _tw_part bigint", arrays=True)
    marks = [f"_tw_g{i}" for i in range(len(group))]
    return apply_per_window(partial, marks, [], ["_tw_part"], joined, schema, arrays=True)
