"""Taxi rides and fares from headerless CSV lines.

Ride fields: driverId, isStart, endTime, startTime, startLon, startLat,
endLon, endLat, passengerCnt, rideId, taxiId (end time comes before start
time).  Fare fields: driverId, rideId, taxiId, startTime, paymentType, tip,
tolls, totalFare.  Lines are split on commas with no quoting and no trimming
after trailing empty fields are dropped.  Driver ids stay text and match
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.functions.parsing import digits_long, field, money, split_all_fields, split_fields, with_computed_once
from tidewater.functions.timefmt import is_iso_millis, iso_to_text, strict_timestamp, whole_minutes_between

VALID, REJECTED = "valid", "rejected"
SHORT_ROW, BAD_END, BAD_START = "short_row", "bad_end_time", "bad_start_time"


def classify_rides(df: DataFrame, line: str = "line", normalize_iso: bool = False) -> DataFrame:
    """Add the typed ride columns plus ``status`` and ``reason``.

    A time is valid only as exactly ``yyyy-MM-dd HH:mm:ss`` (UTC).  With
    ``normalize_iso`` the ISO form ``yyyy-MM-ddTHH:mm:ss.SSSZ`` is first
    rewritten to it, and ``normalized`` records whether either time was.
    """
    df = with_computed_once(df, "_tw_parts", split_fields(line, ","))
    parts = F.col("_tw_parts")
    end_text, start_text = field(parts, 3), field(parts, 4)
    if normalize_iso:
        normalized = is_iso_millis(end_text) | is_iso_millis(start_text)
        end_text, start_text = iso_to_text(end_text), iso_to_text(start_text)
    df = with_computed_once(df, "_tw_times", F.struct(strict_timestamp(end_text).alias("end"),
                                                      strict_timestamp(start_text).alias("start")))
    end_ts, start_ts = F.col("_tw_times.end"), F.col("_tw_times.start")
    short = F.size(parts) < 4
    reason = (F.when(short, F.lit(SHORT_ROW))
               .when(end_ts.isNull(), F.lit(BAD_END))
               .when(start_ts.isNull(), F.lit(BAD_START)))
    d = (df.withColumn("driver_id", field(parts, 1))
           .withColumn("is_start", field(parts, 2))
           .withColumn("end_time", end_ts)
           .withColumn("start_time", start_ts)
           .withColumn("minutes", whole_minutes_between(F.col("start_time"), F.col("end_time")))
           .withColumn("ride_id", digits_long(field(parts, 10)))
           .withColumn("taxi_id", digits_long(field(parts, 11)))
           .withColumn("reason", reason)
           .withColumn("status", F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED))))
    if normalize_iso:
        d = d.withColumn("normalized", normalized)
    return d.drop("_tw_parts", "_tw_times")


def valid_rides(df: DataFrame, line: str = "line", normalize_iso: bool = False) -> DataFrame:
    """Rides whose times parse, with their typed columns."""
    return classify_rides(df, line, normalize_iso).filter(F.col("status") == VALID).drop("status", "reason")


def classify_fares(df: DataFrame, line: str = "line") -> DataFrame:
    """Add typed fare columns and ``loaded`` (at least 8 fields after
    dropping trailing empty ones, so an empty total is not loaded)."""
    df = with_computed_once(df, "_tw_parts", split_fields(line, ","))
    parts = F.col("_tw_parts")
    return (df.withColumn("loaded", F.coalesce(F.size(parts) >= 8, F.lit(False)))
              .withColumn("driver_id", field(parts, 1))
              .withColumn("ride_id", digits_long(field(parts, 2)))
              .withColumn("taxi_id", digits_long(field(parts, 3)))
              .withColumn("payment_type", field(parts, 5))
              .withColumn("total_fare", field(parts, 8))
              .withColumn("total_amount", money(field(parts, 8)))
              .drop("_tw_parts"))


def loaded_fares(df: DataFrame, line: str = "line") -> DataFrame:
    """Fares with all eight fields."""
    return classify_fares(df, line).filter(F.col("loaded")).drop("loaded")


def missing_fare_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``missing_driver`` and ``missing_total``: the field is absent or
    empty when the line is split keeping every field (blanks are present)."""
    parts = split_all_fields(line, ",")

    def missing(pos: int):
        return F.coalesce(field(parts, pos), F.lit("")) == F.lit("")

    return df.withColumn("missing_driver", missing(1)).withColumn("missing_total", missing(8))


def latest_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (arrival order decides),
    with ``order`` and ``cols``.  Combines partially before the shuffle."""
    pick = F.max_by(F.struct(F.col(order), *[F.col(c) for c in cols]), F.col(order)).alias("_tw_last")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_tw_last.{c}").alias(c) for c in [order, *cols]])


def once_per_id(df: DataFrame, id_col: str, order: str) -> DataFrame:
    """Keep one row per non-null ``id_col`` (the greatest ``order``); rows with
    a null id are all kept."""
    row = F.when(F.col(id_col).isNull(), F.col(order)).alias("_tw_row")
    pick = F.max_by(F.struct(*df.columns), F.col(order)).alias("_tw_last")
    return df.groupBy(id_col, row).agg(pick).select("_tw_last.*")
