"""The command-line entry point runs jobs, prints report lines and merges tables."""

import os

import pytest

from tests.support import data_dir, normalize
from tests.tables import at, lines
from tidewater import cli
from tidewater.plans import taxi
from tidewater.sources.lines import LINE_FEED
from tidewater.sources.tables import read_current


def test_run_writes_report_lines(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    cli.main(["run", "driver_report", "--tables", data_dir("sf0.01"), "--lines", "--out", out])
    printed = [r.value for r in spark.read.text(out).collect()]
    assert len(printed) == taxi.driver_report(spark, data_dir("sf0.01")).count()
    assert all(line.startswith("司机[") and line.endswith("$") for line in printed)


def test_run_writes_parquet_with_params_and_quarantine(spark, scratch_dir):
    out, bad = os.path.join(scratch_dir, "sessions"), os.path.join(scratch_dir, "rejected")
    cli.main(["run", "sessionize", "--tables", data_dir("sf0.01"), "--out", out, "--param", "gap=5"])
    assert spark.read.parquet(out).count() > 0
    cli.main(["run", "ingest_rides", "--tables", data_dir("sf0.01"), "--out", os.path.join(scratch_dir, "rides"),
              "--quarantine", bad])
    assert spark.read.parquet(bad).columns == ["line_id", "line", "reason"]


def test_merge_is_idempotent(spark, scratch_dir):
    table = os.path.join(scratch_dir, "drivers")
    files = [r.file_name for r in taxi.ride_rows(spark, data_dir("sf0.01")).select("file_name").distinct().collect()]
    for f in files + files[:1]:
        cli.main(["merge", "drivers", "--tables", data_dir("sf0.01"), "--table", table, "--file", f])
    expected = taxi.driver_state_upsert(spark, data_dir("sf0.01"))
    got = read_current(spark, table).select(*expected.columns)
    assert normalize(got.collect()) == normalize(expected.collect())


def test_live_writes_alert_lines(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    spark.read.parquet(os.path.join(data_dir("sf0.01"), "reading_lines.parquet")).write.parquet(inbox)
    out = os.path.join(scratch_dir, "alerts")
    cli.main(["live", "keyed_threshold_alerts", "--input", inbox, "--checkpoint", os.path.join(scratch_dir, "ck"),
              "--out", out, "--lines"])
    printed = [r.value for r in spark.read.text(out).collect()]
    from tidewater.plans import readings
    alerts = readings.keyed_threshold_alerts(spark, data_dir("sf0.01")).filter("kind = 'alert'").count()
    assert len(printed) == alerts
    assert all(line.startswith("key:") and "异常超过阈值:[" in line for line in printed)


def test_live_jobs_keep_rejected_lines(spark, scratch_dir):
    # Made-up feed; the second run goes on from the checkpoint.
    paths = {name: os.path.join(scratch_dir, name) for name in ("inbox", "ck", "out", "bad")}
    feeds = [lines("m,97", "m,97e3", "m", ""), [(50, at(9), "n, 5"), (60, at(9), "n,5,")]]
    for rows in feeds:
        spark.createDataFrame(rows, LINE_FEED).write.mode("append").parquet(paths["inbox"])
        cli.main(["live", "parse_event_lines", "--input", paths["inbox"], "--checkpoint", paths["ck"],
                  "--out", paths["out"], "--quarantine", paths["bad"]])
    bad = sorted(tuple(r) for r in spark.read.parquet(paths["bad"]).collect())
    assert bad == [("event_lines", 20, "m,97e3", "bad_value"), ("event_lines", 50, "n, 5", "bad_value")]
    kept = sorted(r.seq for r in spark.read.parquet(paths["out"]).collect())
    assert kept == [10, 30, 40, 60]


def test_jobs_without_rejects_refuse_a_quarantine(scratch_dir):
    with pytest.raises(SystemExit):
        cli.main(["run", "sessionize", "--tables", data_dir("sf0.01"), "--quarantine", os.path.join(scratch_dir, "bad")])


def test_live_jobs_take_parameters(spark, scratch_dir):
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    spark.createDataFrame([(1, at(7), "5")], LINE_FEED).write.parquet(inbox)
    cli.main(["live", "org_value_window_tagging", "--input", inbox, "--checkpoint", os.path.join(scratch_dir, "ck"),
              "--out", out, "--param", "key=plant", "--param", "size=5 seconds"])
    row = spark.read.parquet(out).first()
    assert row.key == "plant" and (row.window_start.second, row.window_end.second) == (5, 10)
