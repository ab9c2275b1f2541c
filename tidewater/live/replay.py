"""Event-time windows and sessions on live input, by the rules of the batch jobs.

Spark's own watermark moves once per micro-batch, so what counts as late would
depend on how input happens to arrive in files.  Here each micro-batch is
classified record by record with the batch operators, which start from the
greatest event time seen so far.  Rows of windows and sessions that can still
change are stored until they close.

Results and stored rows are written under the number of the micro-batch and
appear by a rename, so a restart repeats and loses nothing.  Once a batch is
complete, the rows stored for it by the batch before are deleted, so their size
follows what is open, not what has been read.  The result folder has one
``batch=<number>`` folder for each.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.functions.timefmt import parse_interval, seconds_to_micros
from tidewater.operators import eventtime as et, sessions
from tidewater.live.windows import END_MARKER_KEY

# Greatest time seen after the end of input: whatever comes later is dropped.
AFTER_END = 1 << 62

# step(fresh rows, stored rows or None, greatest time before, greatest time now)
# returns the results that are final and the rows to store.
Step = Callable[[DataFrame, DataFrame | None, int | None, int], tuple[DataFrame, DataFrame]]


def _path(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _exists(spark: SparkSession, path: str) -> bool:
    files, place = _path(spark, path)
    return files.exists(place)


def _publish(df: DataFrame, folder: str, name: str, fmt: str = "parquet") -> None:
    """Write ``df`` as ``folder/name``, which readers see whole or not at all."""
    spark, target = df.sparkSession, f"{folder}/{name}"
    if _exists(spark, target):
        return
    pending = f"{folder}/_pending-{uuid.uuid4().hex}"
    df.write.format(fmt).save(pending)
    files, source = _path(spark, pending)
    if not files.rename(source, _path(spark, target)[1]):
        raise OSError(f"could not rename {pending} to {target}")


def run_replay(feed: DataFrame, time: str, step: Step, checkpoint: str, out: str, fmt: str = "parquet",
               render: Callable[[DataFrame], DataFrame] = lambda result: result) -> None:
    """Process all available input of ``feed`` (with ``key`` and the integer
    event time ``time``) and stop; a later call goes on from ``checkpoint``.

    A row with the end-of-input key closes everything that is open.
    """
    state = f"{checkpoint}/open"
    replaced: list[str] = []  # folders of this run that the batch after them no longer needs

    def process(rows: DataFrame, batch: int) -> None:
        spark = rows.sparkSession
        if _exists(spark, f"{state}/clock/{batch}"):
            return
        before, stored = None, None
        if batch:
            before = spark.read.parquet(f"{state}/clock/{batch - 1}").first().seen
            stored = spark.read.parquet(f"{state}/rows/{batch - 1}")
        marker = F.col("key").eqNullSafe(F.lit(END_MARKER_KEY))
        found = rows.agg(F.max(F.when(~marker, F.col(time))).alias("seen"), F.max(marker).alias("ended")).first()
        seen = max((t for t in (before, found.seen) if t is not None), default=None)
        now = AFTER_END if found.ended else seen
        result, still_open = step(rows.filter(~marker), stored, before, now)
        _publish(render(result), out, f"batch={batch}", fmt)
        _publish(still_open, f"{state}/rows", str(batch))
        _publish(spark.createDataFrame([(now,)], "seen bigint"), f"{state}/clock", str(batch))
        for folder in replaced:
            files, place = _path(spark, folder)
            files.delete(place, True)
        replaced[:] = [f"{state}/rows/{batch}", f"{state}/clock/{batch}"]

    query = (feed.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/query")
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def window_step(size: str = "3 seconds", delay: str = "5 seconds", lateness: str = "0 seconds",
                firings: bool = False) -> Step:
    """Windows of rows (seq, key, value, event_us), each written once when the
    watermark passes its end; with ``firings`` also again for each late row."""
    size_us, delay_us, lateness_us = map(parse_interval, (size, delay, lateness))
    last = F.col("window_start_us") + F.lit(size_us - et.ONE_MS)

    def step(fresh: DataFrame, stored: DataFrame | None, before: int | None, now: int | None):
        rows = (et.classify_lateness(fresh, "event_us", size_us, delay_us, lateness_us, seen_us=before)
                  .filter(F.col("status") != et.DROPPED).select("seq", "key", "value", "window_start_us", "status"))
        late = rows.filter(F.col("status") == et.LATE).select("seq", "key", "window_start_us")
        if stored is not None:
            rows = stored.unionByName(rows)
        watermark = F.lit(None if now is None else now - delay_us).cast("bigint")
        closes = last <= watermark
        if before is not None:
            closes &= last > F.lit(before - delay_us)
        if firings:
            fired = et.late_firings(rows)
            again = fired.filter(F.col("kind") == et.LATE).join(
                late.withColumnRenamed("seq", "fired_by"), ["fired_by", "key", "window_start_us"], "left_semi")
            fired = fired.filter((F.col("kind") == et.ON_TIME) & closes).unionByName(again.select(*fired.columns))
            result = fired.select("key", F.timestamp_micros("window_start_us").alias("window_start"),
                                  F.timestamp_micros(F.col("window_start_us") + F.lit(size_us)).alias("window_end"),
                                  "kind", "fired_by", "n", "records")
        else:
            result = et.collect_windows(rows.filter((F.col("status") == et.ON_TIME) & closes), "key",
                                        "window_start_us", size_us)
        return result, rows.filter(F.coalesce(last + F.lit(lateness_us) > watermark, F.lit(False)))

    return step


def session_step(gap: int = 3, delay: int = 1) -> Step:
    """Sessions of rows (event_seq, key, ts_ms), each written once when it and
    all sessions around it are closed."""
    def step(fresh: DataFrame, stored: DataFrame | None, before: int | None, now: int | None):
        rows = sessions.arrival_watermarks(fresh, delay=delay, seen=before)
        if stored is not None:
            rows = stored.unionByName(rows)
        segments = sessions.independent_segments(rows, gap)
        in_segment = F.max("ts_ms").over(Window.partitionBy("key", "segment"))
        watermark = F.lit(None if now is None else now - delay).cast("bigint")
        segments = segments.withColumn("closed", F.coalesce(in_segment + F.lit(gap - 1) <= watermark, F.lit(False)))
        return (sessions.replay_segments(segments.filter("closed"), gap),
                segments.filter("not closed").select(*rows.columns))

    return step


def bounded_disorder_windows(parsed: DataFrame, size: str = "3 seconds", delay: str = "5 seconds"):
    """Arguments of ``run_replay`` for windows with a watermark delay."""
    return parsed.withColumn("event_us", seconds_to_micros("value")), "event_us", window_step(size, delay)


def allowed_lateness_firings(parsed: DataFrame, size: str = "3 seconds", delay: str = "0 seconds",
                             lateness: str = "4 seconds"):
    """Arguments of ``run_replay`` for windows that fire again for late rows."""
    return (parsed.withColumn("event_us", seconds_to_micros("value")), "event_us",
            window_step(size, delay, lateness, firings=True))


def session_backfill(events: DataFrame, gap: int = 3, delay: int = 1):
    """Arguments of ``run_replay`` for sessions of stored or live events."""
    return events, "ts_ms", session_step(gap, delay)
