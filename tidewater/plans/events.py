"""Jobs over the key/event-time socket feed (``event_lines``) and the other line feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.timefmt import parse_interval, seconds_to_micros
from tidewater.operators import eventtime as et
from tidewater.operators.ordering import block_index
from tidewater.operators.records import ACCEPTED, DEFAULTED, SET_ASIDE, classify_key_values, parse_key_values, parse_values
from tidewater.session import use_utc
from tidewater.sources.tables import read_table


def event_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed event lines: accepted and defaulted rows with seq and received_at."""
    use_utc(spark)
    raw = read_table(spark, base_dir, "event_lines").select("seq", "received_at", "line")
    return parse_key_values(raw).select("seq", "received_at", "key", "value", "malformed")


def parse_event_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed key/value rows of the event feed; malformed lines keep the fixed
    ('default', 0) and lines with a non-integer value are set aside."""
    return event_rows(spark, base_dir)


def event_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-field event lines whose value is not an integer, with seq and line."""
    use_utc(spark)
    raw = read_table(spark, base_dir, "event_lines").select("seq", "line")
    return classify_key_values(raw).filter(F.col("status") == SET_ASIDE).select("seq", "line")


def _with_event_us(df: DataFrame) -> DataFrame:
    return df.withColumn("event_us", seconds_to_micros("value"))


def _seq_width(spark: SparkSession, base_dir: str):
    """Block numbering of the arrival order, from a one-column scan of the raw feed."""
    return block_index(read_table(spark, base_dir, "event_lines").select("seq"), "seq")


def event_watermarks(spark: SparkSession, base_dir: str, delay: str = "5 seconds") -> DataFrame:
    """Each parsed row with its event time and the watermark in force when it
    arrived: the greatest earlier event time of any key minus ``delay``."""
    d = et.with_watermark(_with_event_us(event_rows(spark, base_dir)), "event_us", parse_interval(delay),
                          width=_seq_width(spark, base_dir))
    return d.select("seq", "key", F.timestamp_micros("event_us").alias("event_time"),
                    F.timestamp_micros("watermark_us").alias("watermark"))


def _classified(spark: SparkSession, base_dir: str, size: str, delay: str, lateness: str) -> DataFrame:
    return et.classify_lateness(_with_event_us(event_rows(spark, base_dir)), "event_us",
                                parse_interval(size), parse_interval(delay), parse_interval(lateness),
                                width=_seq_width(spark, base_dir))


def classify_lateness(spark: SparkSession, base_dir: str, size: str = "3 seconds", delay: str = "0 seconds",
                      lateness: str = "4 seconds") -> DataFrame:
    """Label each arrival on_time, late or dropped for its event-time window."""
    d = _classified(spark, base_dir, size, delay, lateness)
    return d.select("seq", "key", F.timestamp_micros("window_start_us").alias("window_start"),
                    F.timestamp_micros("watermark_us").alias("watermark"), "status")


def window_lateness_audit(spark: SparkSession, base_dir: str, size: str = "3 seconds", delay: str = "0 seconds",
                          lateness: str = "4 seconds") -> DataFrame:
    """Per key and window, how many arrivals were on time, late or dropped."""
    d = _classified(spark, base_dir, size, delay, lateness)
    return (d.groupBy("key", "window_start_us")
             .agg(F.count_if(F.col("status") == et.ON_TIME).alias("on_time"),
                  F.count_if(F.col("status") == et.LATE).alias("late"),
                  F.count_if(F.col("status") == et.DROPPED).alias("dropped"),
                  F.count(F.lit(1)).alias("total"))
             .select("key", F.timestamp_micros("window_start_us").alias("window_start"),
                     "on_time", "late", "dropped", "total"))


def bounded_disorder_windows(spark: SparkSession, base_dir: str, size: str = "3 seconds",
                             delay: str = "5 seconds") -> DataFrame:
    """Tumbling event-time windows per key with a watermark delay and no
    lateness: each window's on-time records in arrival order."""
    d = _classified(spark, base_dir, size, delay, "0 seconds")
    on_time = d.filter(F.col("status") == et.ON_TIME)
    return et.collect_windows(on_time, "key", "window_start_us", parse_interval(size))


def allowed_lateness_firings(spark: SparkSession, base_dir: str, size: str = "3 seconds",
                             delay: str = "0 seconds", lateness: str = "4 seconds") -> DataFrame:
    """Window firings with allowed lateness: one on-time firing per window and
    one more for every late record, each listing the window so far."""
    d = _classified(spark, base_dir, size, delay, lateness)
    size_us = parse_interval(size)
    fired = et.late_firings(d)
    return fired.select("key", F.timestamp_micros("window_start_us").alias("window_start"),
                        F.timestamp_micros(F.col("window_start_us") + F.lit(size_us)).alias("window_end"),
                        "kind", "fired_by", "n", "records")


def processing_time_windows(spark: SparkSession, base_dir: str, size: str = "2 seconds") -> DataFrame:
    """Each key's records per window of arrival time (received_at); nothing is late."""
    size_us = parse_interval(size)
    d = event_rows(spark, base_dir).withColumn(
        "_ws", F.floor(F.unix_micros("received_at") / F.lit(size_us)).cast("bigint") * F.lit(size_us))
    return et.collect_windows(d, "key", "_ws", size_us)


def org_value_window_tagging(spark: SparkSession, base_dir: str, size: str = "10 seconds",
                             key: str = "orgId") -> DataFrame:
    """Bare integer lines under one constant key, each tagged with its
    arrival-time window and emitted unaggregated."""
    use_utc(spark)
    raw = read_table(spark, base_dir, "number_lines").select("seq", "received_at", "line")
    d = parse_values(raw, key=key).filter(F.col("status") == ACCEPTED)
    d = et.with_window(d, "received_at", parse_interval(size))
    return d.select("seq", "key", "value", "window_start", "window_end")


def number_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric lines that are not 64-bit integers, with seq and line."""
    raw = read_table(spark, base_dir, "number_lines").select("seq", "line")
    return parse_values(raw).filter(F.col("status") == SET_ASIDE).select("seq", "line")


def line_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly accepted, defaulted and set-aside line counts per socket feed."""
    use_utc(spark)
    parts = []
    for name in ("event_lines", "reading_lines"):
        raw = read_table(spark, base_dir, name).select("received_at", "line")
        parts.append(classify_key_values(raw).select(F.lit(name).alias("source"), "received_at", "status"))
    raw = read_table(spark, base_dir, "number_lines").select("received_at", "line")
    parts.append(parse_values(raw).select(F.lit("number_lines").alias("source"), "received_at", "status"))
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (allrows.groupBy("source", F.date_trunc("hour", "received_at").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
                        F.count_if(F.col("status") == DEFAULTED).alias("defaulted"),
                        F.count_if(F.col("status") == SET_ASIDE).alias("set_aside")))


def approx_arrival_delay_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per key, how late event lines arrive: approximate median and 99th
    percentile of the delay in ms, and its exact maximum."""
    d = event_rows(spark, base_dir).filter(~F.col("malformed"))
    delay = F.unix_millis("received_at") - F.col("value") * F.lit(1000)
    d = d.withColumn("delay_ms", F.when(F.abs(F.col("value")) <= 9_000_000_000_000, delay))
    return (d.groupBy("key")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx("delay_ms", [0.5, 0.99], accuracy).alias("_p"),
                  F.max("delay_ms").alias("max_ms"))
             .select("key", "n", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p99_ms"), "max_ms"))


def hourly_lateness_report(spark: SparkSession, base_dir: str, size: str = "3 seconds", delay: str = "0 seconds",
                           lateness: str = "4 seconds") -> DataFrame:
    """Per hour of arrival: parsed lines and how many were on time, late or
    dropped under the windowing rule, to watch the lateness settings over time."""
    d = _classified(spark, base_dir, size, delay, lateness)
    return (d.groupBy(F.date_trunc("hour", "received_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(F.col("status") == et.ON_TIME).alias("on_time"),
                  F.count_if(F.col("status") == et.LATE).alias("late"),
                  F.count_if(F.col("status") == et.DROPPED).alias("dropped")))
