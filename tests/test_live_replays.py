"""Live event-time windows and sessions give the batch jobs' rows, however input arrives."""

import os

import pytest

from tests.support import data_dir, normalize
from tests.tables import at
from tidewater import cli
from tidewater.plans import events, sessions
from tidewater.sources.lines import LINE_FEED

JOBS = {"bounded_disorder_windows": (events.bounded_disorder_windows, "event_lines", "seq"),
        "allowed_lateness_firings": (events.allowed_lateness_firings, "event_lines", "seq"),
        "session_backfill": (sessions.session_backfill, "session_events", "event_seq")}


def _land(rows, order, parts, inbox, first=0):
    """Write rows in arrival order as files whose times increase."""
    seen = set(os.listdir(inbox)) if os.path.isdir(inbox) else set()
    low, high = rows.selectExpr(f"min({order})", f"max({order}) + 1").first()
    for i in range(parts):
        start, end = (low + (high - low) * k // parts for k in (i, i + 1))
        rows.filter(f"{order} >= {start} and {order} < {end}").coalesce(1).write.mode("append").parquet(inbox)
        new = [f for f in os.listdir(inbox) if f.endswith(".parquet") and f not in seen]
        for f in new:
            os.utime(os.path.join(inbox, f), (1_000_000 + 10 * (first + i),) * 2)
        seen.update(new)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("parts", [1, 4])
def test_live_equals_batch(spark, scratch_dir, job, parts):
    batch, table, order = JOBS[job]
    base, inbox, out = data_dir("sf0.01"), os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    rows = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    command = ["live", job, "--input", inbox, "--checkpoint", os.path.join(scratch_dir, "ck"), "--out", out,
               "--files-per-batch", "1"]
    middle = rows.agg({order: "max"}).first()[0] // 2
    if parts > 1:  # a stop and a restart halfway
        _land(rows.filter(f"{order} <= {middle}"), order, parts // 2, inbox)
        cli.main(command)
        rows = rows.filter(f"{order} > {middle}")
    _land(rows, order, max(parts // 2, 1), inbox, parts)
    cli.main([*command, "--end-of-input"])
    expected = batch(spark, base)
    assert normalize(spark.read.parquet(out).select(*expected.columns).collect()) == normalize(expected.collect())


SHIFT = 1709510400  # a multiple of the window size


def _replayed(spark, folder, job, times):
    rows = [(i + 1, at(i), f"A,{SHIFT + t}") for i, t in enumerate(times)]
    inbox, out = os.path.join(folder, "inbox"), os.path.join(folder, "out")
    spark.createDataFrame(rows, LINE_FEED).coalesce(1).write.parquet(inbox)
    cli.main(["live", job, "--input", inbox, "--checkpoint", os.path.join(folder, "ck"), "--out", out,
              "--end-of-input"])
    return spark.read.parquet(out).collect()


def _records(*times):
    return "".join(f"(A,{SHIFT + t})" for t in times)


def test_record_behind_the_watermark_is_left_out(spark, scratch_dir):
    found = _replayed(spark, scratch_dir, "bounded_disorder_windows", [1, 7, 2, 8, 0, 11])
    assert sorted(r.records for r in found) == sorted([_records(1, 2), _records(7, 8), _records(11)])


def test_late_records_fire_their_window_again(spark, scratch_dir):
    found = _replayed(spark, scratch_dir, "allowed_lateness_firings", [1, 7, 2, 3, 3, 4])
    assert sorted((r.fired_by, r.kind, r.records) for r in found) == [
        (1, "on_time", _records(1)), (2, "on_time", _records(7)), (4, "late", _records(3)),
        (5, "late", _records(3, 3)), (6, "late", _records(3, 3, 4))]


def test_stored_rows_follow_what_is_open(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    for part in range(12):
        rows = [(100 * part + i, at(i), f"A,{SHIFT + 10 * part + i}") for i in range(10)]
        _land(spark.createDataFrame(rows, LINE_FEED), "seq", 1, inbox, part)
    cli.main(["live", "bounded_disorder_windows", "--input", inbox, "--checkpoint", os.path.join(scratch_dir, "ck"),
              "--out", os.path.join(scratch_dir, "out"), "--files-per-batch", "1"])
    stored = os.path.join(scratch_dir, "ck", "open", "rows")
    assert len(os.listdir(stored)) == 1
    assert spark.read.parquet(os.path.join(stored, *os.listdir(stored))).count() < 20
