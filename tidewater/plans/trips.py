"""Jobs over trips, the rides of ``ride_lines`` joined with their fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import taxi, trips as ops
from tidewater.plans.taxi import fare_rows, fare_lines, ride_lines


def _rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return taxi.valid_rides(ride_lines(spark, base_dir), normalize_iso=True)


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trip table: each ride's start record, end record and fare in one row."""
    return ops.build_trips(_rides(spark, base_dir), fare_rows(spark, base_dir)).select(
        "ride_id", "driver_id", "taxi_id", "start_time", "end_time", "minutes", "status", "payment_type", "total_amount")


def trip_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride and fare lines that the trip table cannot use, with line_id and line."""
    rides = taxi.classify_rides(ride_lines(spark, base_dir), normalize_iso=True).filter(F.col("status") == taxi.REJECTED)
    fares = taxi.classify_fares(fare_lines(spark, base_dir)).filter(~F.col("loaded"))
    return (rides.select(F.lit("ride_lines").alias("source"), "line_id", "line")
                 .unionByName(fares.select(F.lit("fare_lines").alias("source"), "line_id", "line")))


def fleet_load_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides started and ended in each hour, and the most under way at once."""
    return ops.load_by_hour(ops.build_trips(_rides(spark, base_dir)))


def overdue_rides(spark: SparkSession, base_dir: str, limit_seconds: int = 7200) -> DataFrame:
    """Rides still without an end record more than two hours after their start,
    with the line at which that became known."""
    return ops.overdue(_rides(spark, base_dir), limit_seconds)


def overlapping_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips during which the same taxi was also on another trip."""
    return ops.count_overlaps(ops.build_trips(_rides(spark, base_dir))).select(
        "ride_id", "taxi_id", "driver_id", "start_time", "end_time", "overlaps", "other_driver_overlaps")


def trip_flows_between_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, their duration and income between every pair of city areas."""
    return ops.flows(ops.build_trips(_rides(spark, base_dir), fare_rows(spark, base_dir), ["line"]))


def taxi_waits_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long taxis wait for their next trip where their last one ended."""
    return ops.waits(ops.build_trips(_rides(spark, base_dir), end_fields=["line"]))
