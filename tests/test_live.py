"""Live forms agree with the batch jobs and resume from their checkpoints."""

import os

from tests.support import data_dir, normalize
from tidewater.operators.records import parse_key_values
from tidewater.plans import readings
from tidewater.sources.lines import LINE_FEED, line_feed
from tidewater.live import alerts
from tidewater.live.runner import run_available


def _land(spark, src, folder, lo, hi, name):
    """Append one batch of the feed's rows to the folder the feed watches."""
    spark.read.parquet(src).filter(f"seq >= {lo} and seq < {hi}").coalesce(1).write.mode("append").parquet(folder)


def _split_feed(spark, base, folder, table):
    src = os.path.join(base, f"{table}.parquet")
    seqs = spark.read.parquet(src).agg({"seq": "max"}).first()[0]
    cut = seqs // 2
    os.makedirs(folder, exist_ok=True)
    return src, cut, seqs


def test_threshold_feeds_resume(spark, scratch_dir):
    base = data_dir("sf0.01")
    inbox = os.path.join(scratch_dir, "inbox")
    src, cut, top = _split_feed(spark, base, inbox, "reading_lines")
    out = {name: os.path.join(scratch_dir, name) for name in ("keyed", "shared", "sums")}
    jobs = {"keyed": alerts.keyed_threshold_alerts, "shared": alerts.global_threshold_alerts,
            "sums": alerts.running_sum}
    for lo, hi, part in ((0, cut, "part1"), (cut, top + 1, "part2")):
        _land(spark, src, inbox, lo, hi, part)
        for name, fn in jobs.items():
            feed = parse_key_values(line_feed(spark, inbox, LINE_FEED))
            run_available(fn(feed), os.path.join(scratch_dir, f"ck_{name}"), "parquet", out[name])
    keyed = spark.read.parquet(out["keyed"])
    assert normalize(keyed.collect()) == normalize(readings.keyed_threshold_alerts(spark, base).collect())
    shared = spark.read.parquet(out["shared"])
    assert normalize(shared.collect()) == normalize(readings.global_threshold_alerts(spark, base).collect())
    sums = spark.read.parquet(out["sums"])
    assert normalize(sums.collect()) == normalize(readings.running_reading_sum(spark, base).collect())


def test_windowed_word_count_live_matches_batch(spark, scratch_dir):
    from tidewater.plans import words
    from tidewater.sources.lines import TEXT_LINES
    from tidewater.live.windows import windowed_word_counts
    base = data_dir("sf0.01")
    src = spark.read.parquet(os.path.join(base, "text_lines.parquet"))
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    lo, hi = src.agg({"received_at": "min"}).first()[0], src.agg({"received_at": "max"}).first()[0]
    cut = lo + (hi - lo) / 2
    for part in (src.filter(src.received_at < cut), src.filter(src.received_at >= cut)):
        part.coalesce(1).write.mode("append").parquet(inbox)
        run_available(windowed_word_counts(line_feed(spark, inbox, TEXT_LINES)), os.path.join(scratch_dir, "ck"),
                      "parquet", out)
    got = spark.read.parquet(out)
    batch = words.windowed_word_counts(spark, base)
    # The window holding the last arrival stays open until later input moves the watermark.
    last_start = batch.agg({"window_start": "max"}).first()[0]
    expected = batch.filter(batch.window_start < last_start)
    assert normalize(got.collect()) == normalize(expected.collect())


def test_short_word_running_counts_live_resumes(spark, scratch_dir):
    from tidewater.plans import words
    from tidewater.sources.lines import TEXT_LINES
    from tidewater.live.words import short_word_running_counts
    base = data_dir("sf0.01")
    src = spark.read.parquet(os.path.join(base, "text_lines.parquet"))
    cut = src.agg({"line_id": "max"}).first()[0] // 2
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    for part in (src.filter(src.line_id <= cut), src.filter(src.line_id > cut)):
        part.coalesce(1).write.mode("append").parquet(inbox)
        run_available(short_word_running_counts(line_feed(spark, inbox, TEXT_LINES)),
                      os.path.join(scratch_dir, "ck"), "parquet", out)
    got = spark.read.parquet(out)
    assert normalize(got.collect()) == normalize(words.short_word_running_counts(spark, base).collect())


def test_arrival_time_window_live_matches_batch(spark, scratch_dir):
    from tidewater.plans import events
    from tidewater.live.windows import arrival_time_windows
    base = data_dir("sf0.01")
    src = spark.read.parquet(os.path.join(base, "event_lines.parquet"))
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    cut = src.agg({"seq": "max"}).first()[0] // 2
    for part in (src.filter(src.seq <= cut), src.filter(src.seq > cut)):
        part.coalesce(1).write.mode("append").parquet(inbox)
        run_available(arrival_time_windows(parse_key_values(line_feed(spark, inbox, LINE_FEED))),
                      os.path.join(scratch_dir, "ck"), "parquet", out)
    got = spark.read.parquet(out)
    batch = events.processing_time_windows(spark, base)
    # Windows at or after the last arrival's window stay open until more input arrives.
    last = batch.agg({"window_start": "max"}).first()[0]
    assert normalize(got.collect()) == normalize(batch.filter(batch.window_start < last).collect())
