"""Levels of meters whose readings hold until the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.operators.ordering import running_aggregate

HOUR_US = 3_600_000_000


def hourly_levels(readings: DataFrame, key: str = "key", value: str = "value", clock: str = "received_at",
                  seq: str = "seq") -> DataFrame:
    """(key, hour, level, covered_seconds): each key's mean value in each hour,
    weighted by how long every reading holds within it.

    A reading holds until the next one of its key, also over hours without any.
    The next arrival is a running minimum from the last reading back, so a busy
    key is spread over many tasks.
    """
    rows = readings.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value"),
                           F.unix_micros(clock).alias("from_us"), F.col(seq).alias("seq"))
    rows = rows.withColumn("back", -F.col("from_us")).withColumn("last", -F.col("seq"))
    held = running_aggregate(rows, "from_us", "min", ["back", "last"], ["key"], inclusive=False, out="to_us")
    first, final = (at - F.pmod(at, F.lit(HOUR_US)) for at in (F.col("from_us"), F.col("to_us") - 1))
    hours = held.filter("to_us > from_us").select("*", F.explode(F.sequence(first, final, F.lit(HOUR_US))).alias("hour"))
    within = F.least("to_us", F.col("hour") + HOUR_US) - F.greatest("from_us", "hour")
    return (hours.withColumn("us", within).groupBy("key", "hour")
                 .agg((F.sum(F.col("value") * F.col("us")) / F.sum("us")).alias("level"),
                      (F.sum("us") / 1_000_000).alias("covered_seconds"))
                 .withColumn("hour", F.timestamp_micros("hour")))
