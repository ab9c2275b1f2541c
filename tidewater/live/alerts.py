"""Threshold alerts and running sums on live readings.

A micro-batch is applied in order of ``seq``.  Only what the rules must remember
goes through state: a key's running total, or its readings above the threshold
since its last alert.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor

from tidewater.operators.alerts import ALERT, PASS, ZERO
from tidewater.live.state import ROWS_OUT, columns_in_order, keep_rows, with_state

# Groups that readings which no buffer takes are spread over.
SPREAD = 64

ALERTS = "seq bigint, key string, value bigint, kind string, values array<bigint>"


class BreachBuffer(StatefulProcessor):
    """Fills a buffer with readings and empties it with an alert at every ``count``-th.

    Groups without a buffer hold only readings that need none.
    """

    def __init__(self, count: int) -> None:
        self.count = count

    def init(self, handle) -> None:
        self.waiting = handle.getListState("waiting", "value bigint")

    def handleInputRows(self, key, rows, timerValues):
        if key[0] is None:
            for frame in rows:
                kind = np.where(frame["value"] == 0, ZERO, PASS)
                yield pd.DataFrame({"seq": frame["seq"], "key": frame["name"], "value": frame["value"], "kind": kind,
                                    "values": None})
            return
        names: dict[int, str] = {}

        def readings():
            for frame in rows:
                # A buffer shared by all keys must name each reading's own.
                if frame["name"].iloc[0] != key[0] or frame["name"].nunique() > 1:
                    names.update(zip(frame["seq"], frame["name"]))
                yield frame

        seq, value = columns_in_order(readings(), ["seq"], "value")
        held = np.array([row[0] for row in self.waiting.get()] if self.waiting.exists() else [], np.int64)
        filled = np.concatenate((held, value))
        place = np.arange(len(held), len(filled)) + 1
        for start in range(0, len(seq), ROWS_OUT):
            part = slice(start, start + ROWS_OUT)
            full = place[part] % self.count == 0
            yield pd.DataFrame({
                "seq": seq[part], "key": [names.get(s, key[0]) for s in seq[part].tolist()], "value": value[part],
                "kind": np.where(full, ALERT, PASS),
                "values": [filled[end - self.count:end].tolist() if now else None for end, now in zip(place[part], full)]})
        keep_rows(self.waiting, [(int(v),) for v in filled[len(filled) - len(filled) % self.count:]])

    def close(self) -> None:
        pass


def _alerts(feed: DataFrame, buffer: Column, threshold: int, count: int) -> DataFrame:
    breach = (F.col("value") != 0) & (F.col("value") > threshold)
    rows = feed.select("seq", "value", F.col("key").alias("name"), F.when(breach, buffer).alias("buffer"),
                         F.when(breach, -1).otherwise(F.pmod("seq", F.lit(SPREAD))).cast("int").alias("spread"))
    return with_state(rows, ["buffer", "spread"], BreachBuffer(count), ALERTS)


def keyed_threshold_alerts(feed: DataFrame, threshold: int = 90, count: int = 3) -> DataFrame:
    """One buffer per key (see ``operators.alerts.threshold_alerts``); every input row gives one output row."""
    return _alerts(feed, F.col("key"), threshold, count)


def global_threshold_alerts(feed: DataFrame, threshold: int = 80, count: int = 3) -> DataFrame:
    """One buffer shared by all keys; an alert names the key of its last reading."""
    return _alerts(feed, F.lit("shared"), threshold, count)


class RunningTotal(StatefulProcessor):
    def init(self, handle) -> None:
        self.total = handle.getValueState("total", "total bigint")

    def handleInputRows(self, key, rows, timerValues):
        seq, value = columns_in_order(rows, ["seq"], "value")
        sums = value.cumsum() + (self.total.get()[0] if self.total.exists() else 0)
        self.total.update((int(sums[-1]),))
        for start in range(0, len(seq), ROWS_OUT):
            part = slice(start, start + ROWS_OUT)
            yield pd.DataFrame({"seq": seq[part], "key": key[0], "running_sum": sums[part]})

    def close(self) -> None:
        pass


def running_sum(feed: DataFrame) -> DataFrame:
    """Each row with its key's running total so far, carried across micro-batches."""
    return with_state(feed.select("seq", "key", "value"), ["key"], RunningTotal(),
                      "seq bigint, key string, running_sum bigint")
