"""Event-time windows, watermarks and allowed lateness on arrival logs.

An arrival log is a batch of rows with a unique arrival order (``seq``).
The watermark before a row is the greatest event time of all earlier
arrivals, of any key, minus a delay.  With ``end`` the end of the row's
epoch-aligned tumbling window (microseconds):

    on_time   no earlier row, or watermark < end - 1 ms
    late      end - 1 ms <= watermark < end - 1 ms + lateness
    dropped   otherwise

These rules replay a live job with one record per watermark step; the
batch form is exact and scales because the global running maximum is
computed block-wise (see ``ordering.running_aggregate``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater.functions.render import tuple_text
from tidewater.functions.timefmt import floor_micros
from tidewater.operators.ordering import DEFAULT_ROWS_PER_BLOCK, running_aggregate

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"
ONE_MS = 1_000


def with_watermark(df: DataFrame, event_us: str, delay_us: int, order_by: Sequence[str] = ("seq",),
                   out: str = "watermark_us", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                   width=None, seen_us: int | None = None) -> DataFrame:
    """Add ``out``: greatest ``event_us`` over strictly earlier rows minus
    ``delay_us`` (null for the first row).  It never decreases along the order.
    ``seen_us`` is the greatest event time before all rows of ``df``, if any.
    ``width`` is a block numbering of the order column (see ``ordering.block_index``)."""
    r = running_aggregate(df, event_us, "max", order_by, inclusive=False, out="_tw_prev_max",
                          rows_per_block=rows_per_block, width=width)
    greatest = F.greatest("_tw_prev_max", F.lit(seen_us).cast("bigint"))
    return r.withColumn(out, greatest - F.lit(delay_us)).drop("_tw_prev_max")


def classify_lateness(df: DataFrame, event_us: str, size_us: int, delay_us: int, lateness_us: int,
                      order_by: Sequence[str] = ("seq",), rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                      width=None, seen_us: int | None = None) -> DataFrame:
    """Add ``window_start_us``, ``window_end_us``, ``watermark_us`` and ``status``."""
    d = with_watermark(df, event_us, delay_us, order_by, rows_per_block=rows_per_block, width=width,
                       seen_us=seen_us)
    start = floor_micros(F.col(event_us), size_us)
    d = d.withColumn("window_start_us", start).withColumn("window_end_us", start + F.lit(size_us))
    last = F.col("window_end_us") - F.lit(ONE_MS)
    wm = F.col("watermark_us")
    status = (F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
               .when(wm < last + F.lit(lateness_us), F.lit(LATE))
               .otherwise(F.lit(DROPPED)))
    return d.withColumn("status", status)


def ordered_records(seq: Column | str, text: Column | str) -> Column:
    """Aggregate: the texts of a group concatenated in ``seq`` order, no separator."""
    s = F.col(seq) if isinstance(seq, str) else seq
    t = F.col(text) if isinstance(text, str) else text
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(s.alias("s"), t.alias("t")))),
                                    lambda x: x["t"]), "")


def collect_windows(df: DataFrame, key: str, window_start_us: str, size_us: int,
                    seq: str = "seq", record: Column | None = None) -> DataFrame:
    """One row per key and window: ``n`` rows and ``records``, the
    '(key,value)' texts in arrival order."""
    rec = record if record is not None else tuple_text(key, "value")
    return (df.withColumn("_tw_rec", rec)
              .groupBy(key, window_start_us)
              .agg(F.count(F.lit(1)).alias("n"), ordered_records(seq, "_tw_rec").alias("records"))
              .select(F.col(key).alias("key"),
                      F.timestamp_micros(F.col(window_start_us)).alias("window_start"),
                      F.timestamp_micros(F.col(window_start_us) + F.lit(size_us)).alias("window_end"),
                      "n", "records"))


def late_firings(classified: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """Firings of windows with allowed lateness, from ``classify_lateness`` output.

    Each key and window with on-time rows fires once with all of them
    (``fired_by`` = its last on-time row).  Each late row fires again with all
    on-time rows plus the late rows up to and including itself.  On-time rows
    of a window always precede its late rows, because the watermark never
    decreases; so a late firing is the on-time list followed by a running list
    of late rows, and only the late part needs a running window.
    """
    kept = classified.withColumn("_tw_rec", tuple_text(key, "value"))
    group = [key, "window_start_us"]
    on_time = (kept.filter(F.col("status") == ON_TIME)
                   .groupBy(*group)
                   .agg(F.count(F.lit(1)).alias("_tw_on_n"),
                        F.max(seq).alias("_tw_on_last"),
                        ordered_records(seq, "_tw_rec").alias("_tw_on_records")))
    late_order = (Window.partitionBy(*group).orderBy(seq)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    late = (kept.filter(F.col("status") == LATE)
                .withColumn("_tw_late_n", F.count(F.lit(1)).over(late_order))
                .withColumn("_tw_late_records", F.array_join(F.collect_list("_tw_rec").over(late_order), "")))
    late = late.join(on_time, group, "left").select(
        F.col(key).alias("key"), "window_start_us", F.lit(LATE).alias("kind"), F.col(seq).alias("fired_by"),
        (F.coalesce(F.col("_tw_on_n"), F.lit(0)) + F.col("_tw_late_n")).alias("n"),
        F.concat(F.coalesce(F.col("_tw_on_records"), F.lit("")), F.col("_tw_late_records")).alias("records"))
    fired = on_time.select(F.col(key).alias("key"), "window_start_us", F.lit(ON_TIME).alias("kind"),
                           F.col("_tw_on_last").alias("fired_by"), F.col("_tw_on_n").alias("n"),
                           F.col("_tw_on_records").alias("records"))
    return fired.unionByName(late)


def with_window(df: DataFrame, clock: str, size_us: int, prefix: str = "window") -> DataFrame:
    """Tag each row with the epoch-aligned window of ``clock`` holding it,
    as ``<prefix>_start`` and ``<prefix>_end``; no shuffle, no aggregation."""
    start = floor_micros(F.unix_micros(F.col(clock)), size_us)
    return (df.withColumn(f"{prefix}_start", F.timestamp_micros(start))
              .withColumn(f"{prefix}_end", F.timestamp_micros(start + F.lit(size_us))))


def with_event_time(df: DataFrame, col: str, unit: str = "seconds", out: str = "ts") -> DataFrame:
    """Add ``out``, the event time taken from a field of epoch ``seconds`` or
    ``milliseconds`` (null when outside the timestamp range)."""
    from tidewater.functions.timefmt import seconds_to_timestamp

    if unit == "seconds":
        return df.withColumn(out, seconds_to_timestamp(col))
    if unit == "milliseconds":
        return df.withColumn(out, F.when(F.abs(F.col(col)) <= 9_000_000_000_000_000, F.timestamp_millis(col)))
    raise ValueError("unit must be 'seconds' or 'milliseconds'")


def with_processing_time(df: DataFrame, clock: Column | None = None, out: str = "processed_at") -> DataFrame:
    """Stamp rows with the time they are processed, as 'yyyy-MM-dd HH:mm:ss'
    (UTC).  ``clock`` replaces the wall clock, for replays and tests."""
    from tidewater.functions.timefmt import format_text

    return df.withColumn(out, format_text(clock if clock is not None else F.current_timestamp()))
