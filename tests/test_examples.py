"""Small hand-built inputs with known results, including odd rows."""

import datetime as dt
from decimal import Decimal

from tests.tables import at, lines, write_tables
from tidewater.plans import events, readings, sessions, taxi, words


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_parse_event_lines_examples(spark, scratch_dir):
    # Made-up feed lines covering each parsing rule.
    base = write_tables(spark, scratch_dir, event_lines=lines(
        "A,1", "A,1,", "A,+1", ",5", "A", "A,", "A,1,2", ",,", "", "A,x", "A, 1", "A,1.0", "A,0017",
        "A,9223372036854775808", "A,-3"))
    got = rows(events.parse_event_lines(spark, base).select("seq", "key", "value", "malformed"), "seq")
    assert got == [
        (10, "A", 1, False), (20, "A", 1, False), (30, "A", 1, False), (40, "", 5, False),
        (50, "default", 0, True), (60, "default", 0, True), (70, "default", 0, True), (80, "default", 0, True),
        (90, "default", 0, True), (130, "A", 17, False), (150, "A", -3, False)]


def test_allowed_lateness_trace(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, event_lines=lines("A,1", "A,7", "A,2", "A,3", "A,3", "A,4"))
    status = rows(events.classify_lateness(spark, base).select("seq", "status"), "seq")
    assert [s for _, s in status] == ["on_time", "on_time", "dropped", "late", "late", "late"]
    firings = rows(events.allowed_lateness_firings(spark, base).select("kind", "fired_by", "n", "records"), "fired_by")
    assert firings == [("on_time", 10, 1, "(A,1)"), ("on_time", 20, 1, "(A,7)"), ("late", 40, 1, "(A,3)"),
                       ("late", 50, 2, "(A,3)(A,3)"), ("late", 60, 3, "(A,3)(A,3)(A,4)")]
    audit = rows(events.window_lateness_audit(spark, base).select("on_time", "late", "dropped", "total"))
    assert sorted(audit) == [(0, 3, 0, 3), (1, 0, 0, 1), (1, 0, 1, 2)]


def test_bounded_disorder_trace(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, event_lines=lines("A,1", "A,7", "A,2", "A,8", "A,0", "A,11"))
    got = rows(events.bounded_disorder_windows(spark, base).select("n", "records"), "window_start")
    assert got == [(2, "(A,1)(A,2)"), (2, "(A,7)(A,8)"), (1, "(A,11)")]


def test_event_watermarks_never_decrease(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, event_lines=lines("A,10", "B,3", "A,20", "junk", "B,15"))
    got = rows(events.event_watermarks(spark, base).select("seq", "watermark"), "seq")
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(10, None), (20, epoch + dt.timedelta(seconds=5)), (30, epoch + dt.timedelta(seconds=5)),
                   (40, epoch + dt.timedelta(seconds=15)), (50, epoch + dt.timedelta(seconds=15))]


def test_processing_time_windows(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, event_lines=lines("A,9", "A,1", "A,5", start=0.0, step=1.0))
    got = rows(events.processing_time_windows(spark, base).select("n", "records"), "window_start")
    assert got == [(2, "(A,9)(A,1)"), (1, "(A,5)")]


def test_number_lines_tagging(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, number_lines=lines(
        "7", "0017", "-2", " 1", "12.5", "12a", "", "9223372036854775807", "9223372036854775808", "٣"))
    got = rows(events.org_value_window_tagging(spark, base).select("seq", "key", "value"), "seq")
    assert got == [(10, "orgId", 7), (20, "orgId", 17), (30, "orgId", -2), (80, "orgId", 9223372036854775807)]


def test_threshold_alerts_examples(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, reading_lines=lines(
        "A,91", "B,95", "A,0", "A,90", "A,92", "B,80", "A,93", "A,99"))
    keyed = rows(readings.keyed_threshold_alerts(spark, base).select("kind", "values"), "seq")
    assert keyed == [("pass", None), ("pass", None), ("zero", None), ("pass", None), ("pass", None),
                     ("pass", None), ("alert", [91, 92, 93]), ("pass", None)]
    shared = rows(readings.global_threshold_alerts(spark, base).select("key", "kind", "values"), "seq")
    assert [k for _, k, _ in shared] == ["pass", "pass", "zero", "alert", "pass", "pass", "pass", "alert"]
    assert shared[3] == ("A", "alert", [91, 95, 90]) and shared[7] == ("A", "alert", [92, 93, 99])
    summary = rows(readings.threshold_alert_summary(spark, base), "key")
    assert summary == [("A", 6, 1, 4, 1, 1, 99), ("B", 2, 0, 1, 0, 1, 95)]
    sums = rows(readings.running_reading_sum(spark, base).select("running_sum"), "seq")
    assert [s for (s,) in sums] == [91, 95, 91, 181, 273, 175, 366, 465]


def test_sessions_examples(spark, scratch_dir):
    events_ = [(i, k, t, 1) for i, (k, t) in enumerate(
        [("a", 1), ("b", 1), ("b", 3), ("b", 5), ("c", 6), ("a", 10), ("c", 11)])]
    base = write_tables(spark, scratch_dir, session_events=events_ + [(99, "a", None, 1)])
    got = rows(sessions.sessionize(spark, base), "session_start", "key")
    assert got == [("a", 1, 4, 1, 1), ("b", 1, 8, 5, 3), ("c", 6, 9, 6, 1), ("a", 10, 13, 10, 1),
                   ("c", 11, 14, 11, 1)]


def test_session_boundary_and_sums(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, session_events=[
        (1, "a", 1, 2), (2, "a", 4, None), (3, "a", 8, None), (4, "A", 4, -1), (5, "a ", 4, 0)])
    got = rows(sessions.session_sums(spark, base), "key", "session_start")
    assert got == [("A", 4, 7, 1, -1), ("a", 1, 7, 2, 2), ("a", 8, 11, 1, None), ("a ", 4, 7, 1, 0)]


def test_dedupe_keeps_first_arrival(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, session_events=[
        (5, "u", 10, 1), (3, "u", 10, 1), (7, "u", None, None), (9, "u", None, None), (8, "U", 10, 1)])
    got = rows(sessions.dedupe_session_events(spark, base), "event_seq")
    assert got == [(3, "u", 10, 1), (7, "u", None, None), (8, "U", 10, 1)]


# Made-up ride and fare records for the test.
RIDES = [
    "1,START,2013-01-01 00:10:59,2013-01-01 00:00:00,-73.9,40.7,-73.8,40.8,1,101,11",
    "1,END,2013-01-01 01:05:00,2013-01-01 01:00:00,-73.9,40.7,-73.8,40.8,2,102,11",
    "2,END,2013-01-01 00:00:00,2013-01-01 00:01:30,-73.9,40.7,-73.8,40.8,1,103,12",
    "3,END,bad,2013-01-01 00:00:00,-73.9,40.7,-73.8,40.8,1,104,13",
]
FARES = [
    "1,101,11,2013-01-01 00:00:00,CARD,1.0,0.0,12.50",
    "1,102,11,2013-01-01 01:00:00,CASH,0.0,0.0,7.00",
    "3,104,13,2013-01-01 00:00:00,CASH,0.0,0.0,9.00",
]


def _taxi_tables(spark, folder, rides=RIDES, fares=FARES):
    return write_tables(spark, folder,
                        ride_lines=[(i + 1, "r.csv", l) for i, l in enumerate(rides)],
                        fare_lines=[(i + 1, "f.csv", l) for i, l in enumerate(fares)])


def test_taxi_joins_tell_apart(spark, scratch_dir):
    base = _taxi_tables(spark, scratch_dir)
    j1 = rows(taxi.fares_with_ride_minutes(spark, base).select("driver_id", "minutes", "total_fare"), "line_id")
    assert j1 == [("1", 5, "12.50"), ("1", 5, "7.00"), ("3", None, "9.00")]
    j2 = rows(taxi.matched_fares(spark, base).select("driver_id", "minutes", "total_fare"), "line_id")
    assert j2 == [("1", 5, "12.50"), ("1", 5, "7.00")]
    j3 = rows(taxi.driver_report(spark, base), "driver_id")
    assert j3 == [("1", 5, "7.00"), ("2", -1, None)]
    lines_ = [r.line for r in taxi.driver_report_lines(taxi.driver_report(spark, base)).orderBy("line").collect()]
    assert lines_ == ["司机[1], 行程总耗时:5分, 总收入：7.00$", "司机[2], 行程总耗时:-1分, 总收入：null$"]
    totals = rows(taxi.driver_totals(spark, base), "driver_id")
    assert totals == [("1", 1, 5, Decimal("19.50")), ("2", 1, -1, None)]


def test_split_bad_rides_reasons(spark, scratch_dir):
    rides = RIDES + [
        "4,END,2024-02-30 10:00:00,2024-02-01 10:00:00",
        "5,END,2024-03-05 01:02:03,2024-3-5 1:02:03",
        "6,END,2020-10-15T10:20:34.123Z,2020-10-15 10:00:00,0,0,0,0,1,106,16",
        "", "7,END", "8,END,2024-01-01 25:00:00,2024-01-01 00:00:00"]
    base = _taxi_tables(spark, scratch_dir, rides=rides)
    got = rows(taxi.split_bad_rides(spark, base).select("status", "reason"), "line_id")
    assert got == [("valid", None)] * 3 + [("rejected", "bad_end_time"), ("rejected", "bad_end_time"),
                                          ("rejected", "bad_start_time"), ("rejected", "bad_end_time"),
                                          ("rejected", "short_row"), ("rejected", "short_row"),
                                          ("rejected", "bad_end_time")]
    norm = rows(taxi.normalize_ride_timestamps(spark, base).select("line_id", "minutes", "normalized"), "line_id")
    assert norm[-1] == (7, 20, True) and all(not n for _, _, n in norm[:-1])


def test_fare_parsing(spark, scratch_dir):
    fares = FARES + ["9,1,1,t,cash,0,0,12.5", "9,2,1,t, CRD,0,0,1e3", "9,3,1,t,,0,0, 7.00",
                     "9,4,1,t,CSH,0,0,", ",5,x,t,CSH,0,0,n/a", "9,6,1,t,CSH,0,0,-3.456"]
    base = _taxi_tables(spark, scratch_dir, fares=fares)
    got = rows(taxi.ingest_fares(spark, base).select("line_id", "ride_id", "taxi_id", "total_amount"), "line_id")
    assert got[3:] == [(4, 1, 1, Decimal("12.50")), (5, 2, 1, None), (6, 3, 1, None), (8, 5, None, None),
                       (9, 6, 1, None)]
    clean = rows(taxi.clean_payment_types(spark, base).select("line_id", "present", "length", "cleaned"), "line_id")
    assert clean[3:6] == [(4, True, 4, "CASH"), (5, True, 4, " CRD"), (6, False, 0, "UNKNOWN")]
    missing = rows(taxi.require_fare_fields(spark, base), "line_id")
    assert missing == [(7, False, True), (8, True, False)]


def test_words_examples(spark, scratch_dir):
    # Made-up lines for the test.
    texts = ["Rain wind Rain SUN", "!Hi there.", "!Hi naïve a_1.", "The quick fox, the jumping fox", "", "!!!",
             "straße 数据 данные co-op don't"]
    base = write_tables(spark, scratch_dir,
                        text_lines=[(i * 10, "doc", i + 1, at(i), t) for i, t in enumerate(texts)])
    keep = rows(words.tokenize_words_keep_case(spark, base).filter("line_id = 10").select("word"), "pos")
    assert [w for (w,) in keep] == ["", "Hi", "there"]
    empty = rows(words.tokenize_words_keep_case(spark, base).filter("line_id in (40, 50)").select("line_id", "word"))
    assert empty == [(40, "")]
    low = rows(words.tokenize_words(spark, base).filter("line_id = 20").select("word"), "pos")
    assert [w for (w,) in low] == ["hi", "na", "ve", "a_1"]
    freq = dict(rows(words.word_frequency_sql(spark, base)))
    assert freq["Rain"] == 2 and freq["SUN"] == 1 and freq["wind"] == 1 and freq[""] == 3
    short = rows(words.short_word_running_counts(spark, base).filter("line_id = 30").select("word", "running_count"),
                 "pos")
    assert short == [("the", 1), ("fox", 1), ("the", 2), ("fox", 2)]
    routes = rows(words.route_words_by_length(spark, base).filter("line_id = 30").select("word", "route"), "pos")
    assert routes == [("the", "short"), ("fox", "short"), ("the", "short"), ("jumping", "long"), ("fox", "short")]
    feed = rows(words.long_word_feed(spark, base).filter("line_id = 30").select("word", "stamp", "line"))
    assert len(feed) == 1 and feed[0][0] == "jumping" and feed[0][1] == "2024-03-04 00:00:03"
    assert feed[0][2].startswith("(out: 2024-03-04 00:00:03, out4:") and feed[0][2].endswith(",jumping,1)")


def test_quality_operators(spark):
    import pytest
    from pyspark.errors import PySparkException
    from tidewater.operators.quality import clean_text, count_distinct, require_present
    df = spark.createDataFrame([("Odette",), ("Bernard",), (None,), ("",)], "name string")
    got = [tuple(r) for r in clean_text(df, "name", "default", upper=True, max_length=6).collect()]
    assert got == [("Odette", True, 6, "ODETTE"), ("Bernard", True, 7, "default"), (None, False, 0, "default"),
                   ("", False, 0, "default")]
    assert [r.missing_name for r in require_present(df, ["name"]).collect()] == [False, False, True, True]
    assert require_present(df, ["name"], "reject").count() == 2
    with pytest.raises(PySparkException):
        require_present(df, ["name"], "fail").collect()
    nums = spark.createDataFrame([(v,) for v in [30, 7, 7, -5, 0, 30, None, None]], "value int")
    assert count_distinct(nums, "value").first().n_distinct == 5
