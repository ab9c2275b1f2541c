"""User functions over event-time windows of the event feed and the click events."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.timefmt import parse_interval
from tidewater.operators.ordering import DEFAULT_ROWS_PER_BLOCK
from tidewater.operators.sessions import assign_sessions
from tidewater.operators.windowfn import summarize_per_window
from tidewater.plans.events import event_rows
from tidewater.plans.sessions import session_events

SUMMARY_SCHEMA = ("source string, key string, window_start bigint, window_end bigint, n bigint, "
                  "first_seq bigint, last_seq bigint, value_sum bigint")


def window_summary(source: str):
    """A window function: one summary row per window (count, first and last
    arrival, and the sum of the known values), bounds in epoch milliseconds."""
    def summarize(key: tuple, window: tuple, rows: dict) -> list[tuple]:
        seqs, values = rows["seq"], rows["value"]
        known = values[~np.isnan(values)] if values.dtype.kind == "f" else values
        total = sum(int(v) for v in known) if len(known) else None  # may exceed 64 bits on the way
        return [(source, key[0], int(window[0]), int(window[1]), len(seqs), int(seqs[0]), int(seqs[-1]), total)]
    return summarize


def merge_summaries(earlier: tuple, later: tuple) -> tuple:
    """The summary of a window from those of two neighbouring parts."""
    sums = [part[7] for part in (earlier, later) if part[7] is not None and part[7] == part[7]]
    return (*earlier[:4], earlier[4] + later[4], earlier[5], later[6], int(sum(sums)) if sums else None)


def per_window_function(spark: SparkSession, base_dir: str, size: str = "3 seconds", gap: int = 3) -> DataFrame:
    """A user function called on every 3 s event-time window of the event
    feed (per key) and every session of the click events (per user)."""
    return window_function_summary(spark, base_dir, size, gap)


def window_function_summary(spark: SparkSession, base_dir: str, size: str = "3 seconds", gap: int = 3,
                            rows_per_part: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """One summary row for every 3 s event window and every user session.

    Windows of more than ``rows_per_part`` rows, such as all malformed lines
    together, are summarised in parts by several tasks.
    """
    size_ms = parse_interval(size) // 1000
    event_ms = F.try_multiply("value", F.lit(1000))
    ev = (event_rows(spark, base_dir).withColumn("window_start", event_ms - F.pmod(event_ms, F.lit(size_ms)))
            .filter(F.col("window_start").isNotNull())
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
            .select("key", "window_start", "window_end", "seq", "value"))
    tumbling = summarize_per_window(ev, ["key"], ["window_start", "window_end"], ["seq"], window_summary("event_lines"),
                                    merge_summaries, SUMMARY_SCHEMA, rows_per_part)
    se = assign_sessions(session_events(spark, base_dir), gap=gap)
    bounds = (se.groupBy("key", "session_start")
                .agg((F.max("ts_ms") + F.lit(gap)).alias("window_end")))
    se = (se.join(bounds, ["key", "session_start"])
            .select("key", F.col("session_start").alias("window_start"), "window_end",
                    F.col("event_seq").alias("seq"), F.col("weight").cast("bigint").alias("value")))
    sess = summarize_per_window(se, ["key"], ["window_start", "window_end"], ["seq"], window_summary("session_events"),
                                merge_summaries, SUMMARY_SCHEMA, rows_per_part)
    return tumbling.unionByName(sess)
