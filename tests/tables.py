"""Small input tables built by the tests, written as parquet like the stored ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 4, tzinfo=UTC)

SCHEMAS = {
    "event_lines": "seq bigint, received_at timestamp, line string",
    "reading_lines": "seq bigint, received_at timestamp, line string",
    "number_lines": "seq bigint, received_at timestamp, line string",
    "session_events": "event_seq bigint, key string, ts_ms bigint, weight int",
    "text_lines": "line_id bigint, file_name string, line_no int, received_at timestamp, line string",
    "ride_lines": "line_id bigint, file_name string, line string",
    "fare_lines": "line_id bigint, file_name string, line string",
    "activity_lines": "line_id bigint, received_at timestamp, line string",
}


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write each given list of rows as ``<folder>/<name>.parquet``; missing
    line tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def lines(*texts: str, start: float = 0.0, step: float = 1.0) -> list[tuple]:
    """(seq, received_at, line) rows in arrival order, seq 10, 20, ..."""
    return [((i + 1) * 10, at(start + i * step), t) for i, t in enumerate(texts)]
