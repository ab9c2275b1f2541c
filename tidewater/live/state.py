"""What the stateful feed functions share.

Their state lives in Spark's RocksDB state store, which writes only what
changed and is restored with the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Rows that a function returns at once.
ROWS_OUT = 10_000


def with_state(rows: DataFrame, keys: list[str], processor: StatefulProcessor, schema: str,
               time_mode: str = "none") -> DataFrame:
    """Run ``processor`` for each group of ``keys``; it returns rows of ``schema``."""
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return rows.groupBy(*keys).transformWithStateInPandas(processor, schema, "append", time_mode)


def columns_in_order(frames: Iterable[pd.DataFrame], order: list[str], *names: str) -> list[np.ndarray]:
    """The integer columns ``order`` and ``names`` of all frames, sorted by ``order``.

    Only these numbers are held, not the frames.
    """
    parts = [[frame[name].to_numpy(np.int64) for name in (*order, *names)] for frame in frames]
    joined = [np.concatenate(column) for column in zip(*parts)]
    place = np.lexsort(joined[:len(order)][::-1])
    return [column[place] for column in joined]


def keep_rows(state, rows: list[tuple]) -> None:
    """Replace what a list state holds; it cannot store an empty list."""
    if rows:
        state.put(rows)
    elif state.exists():
        state.clear()
