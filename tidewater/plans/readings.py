"""Jobs over the key/reading socket feed (``reading_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import alerts
from tidewater.operators.ordering import block_index
from tidewater.operators.readings import hourly_levels
from tidewater.operators.records import SET_ASIDE, classify_key_values, parse_key_values
from tidewater.session import use_utc
from tidewater.sources.tables import read_table


def reading_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed readings (seq, received_at, key, value, malformed); lines whose
    value is not an integer are set aside, malformed lines read ('default', 0)."""
    use_utc(spark)
    raw = read_table(spark, base_dir, "reading_lines").select("seq", "received_at", "line")
    return parse_key_values(raw).select("seq", "received_at", "key", "value", "malformed")


def ingest_reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings, the input of all reading and alert jobs.

    ``reading_lines_quarantine`` has the lines whose value is not an integer.
    """
    return reading_rows(spark, base_dir)


def _seq_width(spark: SparkSession, base_dir: str):
    """Block numbering of the arrival order, from a one-column scan of the raw feed."""
    return block_index(read_table(spark, base_dir, "reading_lines").select("seq"), "seq")


def reading_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-field reading lines whose value is not an integer, with seq and line."""
    raw = read_table(spark, base_dir, "reading_lines").select("seq", "line")
    return classify_key_values(raw).filter(F.col("status") == SET_ASIDE).select("seq", "line")


def keyed_threshold_alerts(spark: SparkSession, base_dir: str, threshold: int = 90, count: int = 3) -> DataFrame:
    """Per-key buffers of readings above ``threshold``; every ``count``-th raises an alert."""
    d = alerts.threshold_alerts(reading_rows(spark, base_dir), ["key"], threshold=threshold, count=count)
    return d.select("seq", "key", "value", "kind", "values")


def global_threshold_alerts(spark: SparkSession, base_dir: str, threshold: int = 80, count: int = 3) -> DataFrame:
    """One buffer shared by all keys; the alert carries the key of its last reading."""
    d = alerts.threshold_alerts(reading_rows(spark, base_dir), [], threshold=threshold, count=count,
                                width=_seq_width(spark, base_dir))
    return d.select("seq", "key", "value", "kind", "values")


def running_reading_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with its key's running total so far."""
    d = alerts.running_sum(reading_rows(spark, base_dir), ["key"], "value")
    return d.select("seq", "key", "running_sum")


def count_distinct_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct reading values, and of parsed rows."""
    return reading_rows(spark, base_dir).agg(F.count_distinct("value").alias("n_distinct"),
                                             F.count(F.lit(1)).alias("n_rows"))


def threshold_alert_summary(spark: SparkSession, base_dir: str, threshold: int = 90, count: int = 3) -> DataFrame:
    """Per key: readings, zeros, breaches, alerts, readings left pending and the largest value."""
    d = alerts.threshold_alerts(reading_rows(spark, base_dir), ["key"], threshold=threshold, count=count)
    breaches = F.count_if((F.col("value") != 0) & (F.col("value") > threshold))
    return (d.groupBy("key")
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.count_if(F.col("kind") == alerts.ZERO).alias("zeros"),
                  breaches.alias("breaches"),
                  F.count_if(F.col("kind") == alerts.ALERT).alias("alerts"),
                  F.max("value").alias("max_value"))
             .withColumn("pending", F.col("breaches") - F.lit(count) * F.col("alerts"))
             .select("key", "readings", "zeros", "breaches", "alerts", "pending", "max_value"))


def approx_reading_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile reading per key."""
    return (reading_rows(spark, base_dir).groupBy("key")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("_p"))
            .select("key", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99")))


def hourly_reading_breaches(spark: SparkSession, base_dir: str, threshold: int = 90) -> DataFrame:
    """Per key and hour of arrival: readings, zero readings, readings above
    ``threshold`` and the largest reading, for an hourly alerting dashboard."""
    d = reading_rows(spark, base_dir)
    return (d.groupBy("key", F.date_trunc("hour", "received_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.count_if(F.col("value") == 0).alias("zeros"),
                  F.count_if(F.col("value") > threshold).alias("breaches"),
                  F.max("value").alias("max_value")))


def hourly_reading_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each meter's level hour by hour, every reading weighted by how long it held."""
    return hourly_levels(reading_rows(spark, base_dir).filter("not malformed"))
