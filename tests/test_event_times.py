"""Windows, clocks and summaries at their edges, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tests.tables import at, lines, write_tables
from tidewater.functions.timefmt import floor_micros
from tidewater.operators.eventtime import with_event_time, with_processing_time
from tidewater.operators.words import clock_windows, running_word_counts, tokenize
from tidewater.plans import quarantine, readings, sessions, windows, words


def test_far_times_get_their_own_window(spark):
    times = [-1, 0, 2_999_999, 3_000_000, 1_709_600_123_456_000_001, 9_000_000_000_000_000_002]
    found = spark.createDataFrame([(t,) for t in times], "us bigint").select(floor_micros(F.col("us"), 3_000_000)).collect()
    assert [r[0] for r in found] == [t // 3_000_000 * 3_000_000 for t in times]


def test_event_and_processing_times(spark):
    df = spark.createDataFrame([(86_400, 86_400_500)], "s bigint, ms bigint")
    df = with_event_time(with_event_time(df, "s", "seconds", "a"), "ms", "milliseconds", "b")
    row = with_processing_time(df, F.col("a")).select(F.unix_micros("a"), F.unix_micros("b"), "processed_at").first()
    assert tuple(row) == (86_400_000_000, 86_400_500_000, "1970-01-02 00:00:00")


def test_large_windows_are_summarised_in_parts(spark, scratch_dir):
    made = [f"a,{n % 3}" for n in range(40)] + ["b,4", "x,y,z", "odd", "a,1e3"]
    clicks = [(n, "u", n, None if n % 2 else 2) for n in range(25)] + [(99, "v", 5, None)]
    base = write_tables(spark, scratch_dir, event_lines=lines(*made), session_events=clicks)
    wanted = {("event_lines", "a", 0, 3000, 40, 10, 400, 39), ("event_lines", "b", 3000, 6000, 1, 410, 410, 4),
              ("event_lines", "default", 0, 3000, 2, 420, 430, 0), ("session_events", "u", 0, 27, 25, 0, 24, 26),
              ("session_events", "v", 5, 8, 1, 99, 99, None)}
    for rows_per_part in (1 << 20, 7):
        found = windows.window_function_summary(spark, base, rows_per_part=rows_per_part).collect()
        assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_words_are_counted_in_line_order_when_clocks_go_back(spark, scratch_dir):
    texts = [(1, "f", 1, at(10), "a b a"), (2, "f", 2, at(1), "a"), (3, "g", 1, at(14), "b a")]
    base = write_tables(spark, scratch_dir, text_lines=texts)
    found = sorted(tuple(r)[:4] for r in words.short_word_running_counts(spark, base).collect())
    assert found == [(1, 1, "a", 1), (1, 2, "b", 1), (1, 3, "a", 2), (2, 1, "a", 3), (3, 1, "b", 2), (3, 2, "a", 4)]
    lines_ = clock_windows(spark.read.parquet(base + "/text_lines.parquet"), "received_at", 3_000_000)
    split = running_word_counts(tokenize(lines_, keep=["line_id", "received_at", "window"]), ["line_id", "pos"],
                                "received_at", rows_per_block=1)
    assert sorted(tuple(r) for r in split.select("line_id", "pos", "word", "running_count").collect()) == found
    tagged = clock_windows(spark.createDataFrame([(t[0], t[3]) for t in texts], "line_id long, at timestamp"), "at", 3_000_000)
    start = int(at(0).timestamp()) * 1_000_000
    assert [r.window - start for r in tagged.orderBy("line_id").collect()] == [9_000_000, 9_000_000, 12_000_000]
    index = {(r.word, r.file_name): (r.occurrences, r.lines, r.first_line_no, round(r.weight, 6))
             for r in words.file_search_index(spark, base).collect()}
    assert index == {("a", "f"): (3, 2, 1, 0), ("a", "g"): (1, 1, 1, 0), ("b", "f"): (1, 1, 1, 0), ("b", "g"): (1, 1, 1, 0)}


def test_retention_counts_each_user_once_a_day(spark, scratch_dir):
    day = 86_400_000
    clicks = [(1, "a", 4 * day, 1), (2, "a", 6 * day + 5, 1), (3, "a", 6 * day + 5, 1), (4, "b", 5 * day - 1, 1),
              (5, "c", None, 1), (6, "d", 6 * day, 1)]
    base = write_tables(spark, scratch_dir, session_events=clicks)
    found = sorted(tuple(r) for r in sessions.user_retention_by_day(spark, base).collect())
    first, third = dt.date(1970, 1, 5), dt.date(1970, 1, 7)
    assert found == [(first, 0, 2, 2), (first, 2, 1, 2), (third, 0, 1, 1)]


def test_every_rejected_line_has_its_reason(spark, scratch_dir):
    base = write_tables(
        spark, scratch_dir, event_lines=lines("k,1", "k,x", "k"), number_lines=lines("5", "5.0"),
        activity_lines=[(1, at(0), "o\t5"), (2, at(0), "o"), (3, at(0), "\t5"), (4, at(0), "o\tx\ty"), (5, at(0), "a\tb\tc\td")],
        ride_lines=[(1, "f", "d,START,bad,bad")], fare_lines=[(1, "f", "d,1")])
    found = sorted((r.source, r.line_id, r.reason) for r in quarantine.quarantined_lines(spark, base).collect())
    assert found == [("activity_lines", 2, "field_count"), ("activity_lines", 3, "empty_org"), ("activity_lines", 4, "bad_time"),
                     ("activity_lines", 5, "field_count"), ("event_lines", 20, "bad_value"), ("fare_lines", 1, "short_row"),
                     ("number_lines", 20, "bad_value"), ("ride_lines", 1, "bad_end_time")]


def test_readings_hold_until_the_next_one(spark, scratch_dir):
    half_past = 9 * 3600 + 1800
    feed = [(1, at(half_past), "m,90"), (2, at(half_past + 6300), "m,5"), (3, at(half_past + 6300), "m,60"),
            (4, at(half_past + 7200), "m,70"), (5, at(half_past), "once,1"), (6, at(half_past + 9999), "m")]
    base = write_tables(spark, scratch_dir, reading_lines=feed)
    found = sorted((r.hour.hour, r.key, r.level, r.covered_seconds) for r in readings.hourly_reading_levels(spark, base).collect())
    assert found == [(9, "m", 90, 1800), (10, "m", 90, 3600), (11, "m", 75, 1800)]
