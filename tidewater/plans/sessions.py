"""Jobs over stored click events (``session_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import sessions as ses
from tidewater.sources.tables import read_table


def session_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "session_events").select("event_seq", "key", "ts_ms", "weight")


def sessionize(spark: SparkSession, base_dir: str, gap: int = 3) -> DataFrame:
    """Sessions of each user's events separated by more than ``gap`` ms."""
    return ses.sessionize(session_events(spark, base_dir), gap=gap)


def session_sums(spark: SparkSession, base_dir: str, gap: int = 3) -> DataFrame:
    """Sessions with the sum of their event weights."""
    s = ses.sessionize(session_events(spark, base_dir), gap=gap, weight="weight")
    return s.select("key", "session_start", "session_end", "n", "total_weight")


def session_stats_by_key(spark: SparkSession, base_dir: str, gap: int = 3) -> DataFrame:
    """Per user: sessions, events, largest session, mean duration, first start and last end."""
    s = ses.sessionize(session_events(spark, base_dir), gap=gap)
    duration = F.col("session_end") - F.lit(gap) - F.col("session_start")
    return (s.groupBy("key")
             .agg(F.count(F.lit(1)).alias("sessions"), F.sum("n").cast("bigint").alias("events"),
                  F.max("n").alias("max_events"), F.avg(duration).alias("mean_duration_ms"),
                  F.min("session_start").alias("first_start"), F.max("session_end").alias("last_end")))


def dedupe_session_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored events without re-sent copies: the first arrival of each
    (key, ts_ms, weight), null equal to null."""
    return ses.first_arrivals(session_events(spark, base_dir), ["key", "ts_ms", "weight"], "event_seq")


def approx_session_length_quantiles(spark: SparkSession, base_dir: str, gap: int = 3,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate distribution of events per session and session duration."""
    s = ses.sessionize(session_events(spark, base_dir), gap=gap)
    duration = (F.col("session_end") - F.lit(gap) - F.col("session_start"))
    q = [0.5, 0.9, 0.99]
    r = s.agg(F.count(F.lit(1)).alias("sessions"),
              F.percentile_approx("n", q, accuracy).alias("_e"),
              F.percentile_approx(duration, q, accuracy).alias("_d"))
    return r.select("sessions", *[F.col("_e")[i].alias(f"p{p}_events") for i, p in enumerate((50, 90, 99))],
                    *[F.col("_d")[i].alias(f"p{p}_ms") for i, p in enumerate((50, 90, 99))])


def session_backfill(spark: SparkSession, base_dir: str, gap: int = 3, delay: int = 1) -> DataFrame:
    """Stored click events replayed through an event-time session job with a
    ``gap`` ms gap and a ``delay`` ms watermark; all sessions close at the end."""
    return ses.backfill_sessions(session_events(spark, base_dir), gap=gap, delay=delay)


def user_retention_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the users first seen on a day return on each later day."""
    return ses.retention_by_day(session_events(spark, base_dir))
