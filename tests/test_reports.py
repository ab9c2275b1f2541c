"""Reports on small made-up inputs, with results worked out by hand."""

import datetime as dt

import pytest

from tests.tables import at, lines, write_tables
from tidewater.plans import events, readings, sessions, taxi

START = 1709510400  # 2024-03-04 00:00:00 UTC


def result(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols or df.columns).collect()), key=str)


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """One organisation with two bursts of 42 s, 30 s apart, and another with two records."""
    burst = [s for first in (0, 72) for s in range(first, first + 42) for _ in range(51)]
    texts = [f"busy\t{START + s}\tx" for s in burst] + [f"calm\t{START + 3590}", f"calm\t{START + 3700}"]
    rows = [(i, at(0), text) for i, text in enumerate(texts)]
    return write_tables(spark, str(tmp_path_factory.mktemp("log")), activity_lines=rows)


def test_feed_quality_by_hour(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, event_lines=lines("k,1", "k", "k,x", start=3598), number_lines=lines("7", "x"))
    hour = dt.datetime(2024, 3, 4)
    found = result(events.line_quality_report(spark, base))
    later = hour + dt.timedelta(hours=1)
    assert [(r[0], r[1].hour, *r[2:]) for r in found] == [
        ("event_lines", hour.hour, 2, 1, 1, 0), ("event_lines", later.hour, 1, 0, 0, 1), ("number_lines", hour.hour, 2, 1, 0, 1)]


def test_lateness_by_hour(spark, scratch_dir):
    # Windows of 3 s with 4 s of lateness: after time 7 the window up to 3 is late, after 20 it is dropped.
    base = write_tables(spark, scratch_dir, event_lines=lines("k,1", "k,6", "k,2", "k,20", "k,2"))
    assert [r[1:] for r in result(events.hourly_lateness_report(spark, base))] == [(5, 3, 1, 1)]


def test_readings(spark, scratch_dir):
    feed = lines("m,0", "m,91", "m,90", "n,-5", "n", "m,x")
    base = write_tables(spark, scratch_dir, reading_lines=feed)
    assert result(readings.ingest_reading_lines(spark, base), "seq", "key", "value", "malformed") == [
        (10, "m", 0, False), (20, "m", 91, False), (30, "m", 90, False), (40, "n", -5, False), (50, "default", 0, True)]
    assert result(readings.count_distinct_readings(spark, base)) == [(4, 5)]
    hours = result(readings.hourly_reading_breaches(spark, base), "key", "readings", "zeros", "breaches", "max_value")
    assert hours == [("default", 1, 1, 0, 0), ("m", 3, 1, 1, 91), ("n", 1, 0, 0, -5)]


def test_session_statistics(spark, scratch_dir):
    clicks = [(i, "u", t, 1) for i, t in enumerate([0, 3, 6, 10, 20])]
    base = write_tables(spark, scratch_dir, session_events=clicks)
    # Sessions 0-6, 10 and 20.
    assert result(sessions.session_stats_by_key(spark, base)) == [("u", 3, 5, 3, 2.0, 0, 23)]


def taxi_tables(spark, folder):
    def ride(driver, ride_id, minutes, kind="END"):
        return f"{driver},{kind},2024-03-04 09:{minutes:02d}:00,2024-03-04 09:00:00,0,0,0,0,1,{ride_id},7"

    def fare(driver, ride_id, total, payment="CSH"):
        return f"{driver},{ride_id},7,2024-03-04 09:00:00,{payment},0,0,{total}"

    rides = [ride("a", 1, 10), ride("a", 2, 20), ride("b", 3, 30), ride("b", 3, 30), ride("b", 4, 40, "START")]
    fares = [fare("a", 1, "12.00"), fare("a", 2, "22.00", " csh"), fare("b", 3, "32.00", ""), fare("c", 9, "5.00"),
             fare("", 8, "1.00"), fare("d", 7, "")]
    return write_tables(spark, folder, ride_lines=[(i, "f", text) for i, text in enumerate(rides)],
                        fare_lines=[(i, "f", text) for i, text in enumerate(fares)])


def test_taxi_reports(spark, scratch_dir):
    base = taxi_tables(spark, scratch_dir)
    assert result(taxi.latest_ride_per_driver(spark, base)) == [("a", 1, "END", 20, 2), ("b", 4, "START", 40, 4)]
    assert result(taxi.checked_fares(spark, base), "line_id") == [(0,), (1,), (2,), (3,)]
    assert result(taxi.incomplete_fares(spark, base), "line_id", "missing") == [(4, "driver_id"), (5, "total_fare")]
    totals = [(r[0], r[1], r[2], float(r[3])) for r in result(taxi.fare_totals_by_payment_type(spark, base))]
    assert totals == [(" CSH", 1, 1, 22.0), ("CSH", 3, 3, 18.0), ("UNKNOWN", 1, 1, 32.0)]
    assert result(taxi.unmatched_rides_and_fares(spark, base)) == [(8, "fare_without_ride", "", 1), (9, "fare_without_ride", "c", 1)]
    days = [(r[0], *r[2:5], float(r[5])) for r in result(taxi.driver_daily_activity(spark, base))]
    assert days == [("a", 2, 30, 2, 34.0), ("b", 1, 30, 1, 32.0)]


def test_fare_line_and_strays(spark, scratch_dir):
    base = taxi_tables(spark, scratch_dir)
    fit = taxi.fare_from_minutes_fit(spark, base).first()
    assert (fit.n, round(fit.intercept, 9), round(fit.slope, 9), round(fit.r2, 9)) == (3, 2, 1, 1)
    empty = write_tables(spark, scratch_dir + "/empty")
    assert taxi.stray_fares(spark, empty).count() == 0 and taxi.fare_from_minutes_fit(spark, empty).first().n == 0


def test_one_fare_strays(spark, scratch_dir):
    rides = [(m, "f", f"a,END,2024-03-04 09:{m:02d}:00,2024-03-04 09:00:00,0,0,0,0,1,{m},7") for m in range(1, 41)]
    fares = [(m, "f", f"a,{m},7,2024-03-04 09:00:00,CSH,0,0,{m + (50 if m == 20 else 2)}.00") for m in range(1, 41)]
    base = write_tables(spark, scratch_dir, ride_lines=rides, fare_lines=fares)
    assert result(taxi.stray_fares(spark, base), "ride_id", "minutes", "total") == [(20, 20, 70.0)]
