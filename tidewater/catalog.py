"""The jobs of this library by name, with the report lines each one prints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.functions.render import BURST, DRIVER_REPORT, INACTIVE, THRESHOLD_ALERT, WORD_FREQUENCY, list_text, render
from tidewater.plans import activity, events, quarantine, readings, sessions, taxi, trips, windows, words


def _records(df: DataFrame) -> Column:
    return F.col("records")


def _risks(df: DataFrame) -> Column:
    """One line for each rule that a record meets."""
    return F.explode(F.array_compact(F.array(F.when(F.col("very_active"), render(BURST, "org_id")),
                                             F.when(F.col("inactive"), render(INACTIVE, "org_id")))))


def _alerts(df: DataFrame) -> Column:
    return F.when(F.col("kind") == "alert", render(THRESHOLD_ALERT, "key", list_text("values")))


REPORT_LINES: dict[str, Callable[[DataFrame], Column]] = {
    "word_frequency_sql": lambda df: render(WORD_FREQUENCY, "word", "frequency"),
    "keyed_threshold_alerts": _alerts,
    "global_threshold_alerts": _alerts,
    "driver_report": lambda df: render(DRIVER_REPORT, "driver_id", "minutes", "total_fare"),
    "org_burst_alerts": lambda df: render(BURST, "org_id"),
    "org_risk_report": _risks,
    "inactive_orgs": lambda df: render(INACTIVE, "org_id"),
    "stale_activity_records": lambda df: render(INACTIVE, "org_id"),
    "bounded_disorder_windows": _records,
    "processing_time_windows": _records,
    "allowed_lateness_firings": _records,
    "long_word_feed": lambda df: F.col("line"),
    "short_word_running_counts": lambda df: F.format_string("(%s,%s,%s)", "stamp", "word", "running_count"),
    "session_backfill": lambda df: F.format_string("(%s,%s,%s)", "key", "last_ts", "n"),
}

JOBS: dict[str, Callable] = {
    fn.__name__: fn for fn in [
        activity.ingest_activity_log, activity.risky_seconds, activity.org_burst_alerts, activity.burst_episodes,
        activity.stale_activity_records, activity.inactive_orgs, activity.org_inactivity_episodes,
        activity.hourly_org_activity, activity.approx_distinct_orgs_per_hour, activity.org_last_seen_upsert,
        activity.inactive_orgs_live, activity.org_risk_report,
        events.parse_event_lines, events.event_watermarks, events.classify_lateness, events.window_lateness_audit,
        events.bounded_disorder_windows, events.allowed_lateness_firings, events.processing_time_windows,
        events.org_value_window_tagging, events.line_quality_report, events.approx_arrival_delay_quantiles,
        events.hourly_lateness_report, readings.hourly_reading_breaches, taxi.driver_daily_activity,
        taxi.stray_fares,
        readings.ingest_reading_lines, taxi.checked_fares,
        readings.keyed_threshold_alerts, readings.global_threshold_alerts, readings.running_reading_sum,
        readings.count_distinct_readings, readings.threshold_alert_summary, readings.approx_reading_quantiles,
        sessions.sessionize, sessions.session_sums, sessions.session_stats_by_key, sessions.dedupe_session_events,
        sessions.approx_session_length_quantiles, sessions.session_backfill,
        sessions.user_retention_by_day, quarantine.quarantined_lines, words.file_search_index,
        taxi.split_bad_rides, taxi.ingest_rides, taxi.normalize_ride_timestamps, taxi.ingest_fares,
        taxi.require_fare_fields, taxi.clean_payment_types, taxi.latest_ride_per_driver,
        taxi.fares_with_ride_minutes, taxi.matched_fares, taxi.driver_report, taxi.driver_totals,
        taxi.driver_state_upsert, taxi.fare_totals_by_payment_type, taxi.driver_taxi_groups,
        taxi.fare_from_minutes_fit, taxi.approx_ride_minutes_quantiles, taxi.unmatched_rides_and_fares,
        trips.trips, trips.fleet_load_by_hour, trips.overdue_rides, trips.overlapping_trips,
        trips.trip_flows_between_areas, trips.taxi_waits_by_area, readings.hourly_reading_levels,
        windows.per_window_function, windows.window_function_summary,
        words.tokenize_words, words.tokenize_words_keep_case, words.word_frequency_sql,
        words.word_frequency_case_folded, words.route_words_by_length, words.short_word_running_counts,
        words.long_word_feed, words.windowed_word_counts, words.approx_distinct_words, words.approx_top_words,
    ]
}

# Quarantines: rejected input records of the ingesting jobs.
QUARANTINES: dict[str, Callable] = {
    "parse_event_lines": events.event_lines_quarantine,
    "org_value_window_tagging": events.number_lines_quarantine,
    "ingest_reading_lines": readings.reading_lines_quarantine,
    "keyed_threshold_alerts": readings.reading_lines_quarantine,
    "global_threshold_alerts": readings.reading_lines_quarantine,
    "ingest_activity_log": activity.activity_quarantine,
    "org_last_seen_upsert": activity.activity_quarantine,
    "ingest_rides": taxi.rejected_rides,
    "split_bad_rides": taxi.rejected_rides,
    "driver_report": taxi.rejected_rides,
    "fares_with_ride_minutes": taxi.rejected_rides,
    "matched_fares": taxi.rejected_rides,
    "driver_state_upsert": taxi.rejected_rides,
    "ingest_fares": taxi.short_fares,
    "checked_fares": taxi.incomplete_fares,
    "trips": trips.trip_lines_quarantine,
}


def report_lines(name: str, result: DataFrame) -> DataFrame:
    """The job's result as text lines (column ``line``), in its report format."""
    line = REPORT_LINES[name](result)
    return result.select(line.alias("line")).filter(F.col("line").isNotNull())
