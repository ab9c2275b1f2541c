"""Arrival-time windows on feeds, and the marker that ends a feed's input.

Arrival time only moves forward, so Spark's watermark fits these windows: each
is written once, when the clock has passed its end.  Event-time windows and
sessions are in ``replay``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.render import tuple_text
from tidewater.functions.text import lower_words
from tidewater.operators.eventtime import ordered_records

# Far-future epoch seconds (2200-01-01, still inside pandas' nanosecond range,
# which state functions receive) used as an end-of-input marker.  The
# marker's own window can never close, so it never reaches the output; no
# filter on it is needed (a filter on the key would be pushed below the
# aggregation and stop the marker before it moves the watermark).
END_OF_INPUT_SECONDS = 7_258_118_400
END_MARKER_KEY = "\u0000end-of-input"


def windowed_word_counts(text_lines: DataFrame, size: str = "3 seconds", delay: str = "0 seconds") -> DataFrame:
    """Per-word counts in each window of arrival time, each window written
    once when it closes."""
    words = (text_lines.withWatermark("received_at", delay)
                       .select("received_at", F.explode(lower_words("line")).alias("word")))
    agg = words.groupBy(F.window("received_at", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("frequency"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word",
                      "frequency")


def with_end_marker(spark: SparkSession, feed: DataFrame, marker_dir: str) -> DataFrame:
    """Union ``feed`` with a feed of end-of-input markers read from
    ``marker_dir``; see ``close_at_end``.

    The folder is created here if it is missing, through Spark, so that it may
    live on any shared file system.
    """
    spark.createDataFrame([], feed.schema).write.mode("ignore").parquet(marker_dir)
    return feed.unionByName(spark.readStream.schema(feed.schema).parquet(marker_dir))


def close_at_end(spark: SparkSession, schema, marker_dir: str, row: dict) -> None:
    """Write one far-future marker row into ``marker_dir`` once all input has
    been processed; the next run of the query moves the watermark past every
    open window or session, which closes them.  For one-off backfills: the
    marker makes all later input late for that checkpoint, and its own
    window is never emitted."""
    values = tuple(row.get(f.name) for f in schema.fields)
    spark.createDataFrame([values], schema).write.mode("append").parquet(marker_dir)


def arrival_time_windows(parsed: DataFrame, size: str = "2 seconds", clock: str = "received_at") -> DataFrame:
    """Per key and window of the arrival clock: n and the records
    '(key,value)' in arrival order, each window written once when the clock
    has moved past it (no record is late in arrival time)."""
    d = parsed.withWatermark(clock, "0 seconds").withColumn("_tw_rec", tuple_text("key", "value"))
    agg = (d.groupBy("key", F.window(clock, size).alias("w"))
             .agg(F.count(F.lit(1)).alias("n"), ordered_records("seq", "_tw_rec").alias("records")))
    return agg.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n", "records")
