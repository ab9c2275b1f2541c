"""Command-line entry point: run any job on a folder of input tables.

    python -m tidewater.cli list
    python -m tidewater.cli run JOB --tables DIR [--out PATH] [--lines] [--quarantine PATH] [--param K=V ...]
    python -m tidewater.cli live JOB --input DIR --checkpoint DIR --out PATH [--quarantine PATH] [--end-of-input]
                                       [--param K=V ...]
    python -m tidewater.cli merge drivers|orgs --tables DIR --table PATH [--file NAME] [--from-line N --to-line M]

``run`` writes the result as parquet (or as report lines with ``--lines``;
to the console without ``--out``).  ``live`` runs the live form of a
job over files landing in ``--input`` until no input is left, resuming
from ``--checkpoint`` on the next call.  With ``--quarantine``, input lines
that a job sets aside are kept there.  ``merge`` folds one batch of input
(a ride file, or a range of activity lines) into a stored table, inserting
or updating by key; rerunning a batch changes nothing.
"""

from __future__ import annotations

import argparse
import datetime
import ast
import os
import sys

from tidewater import catalog
from tidewater.session import build_session
from tidewater.sources.lines import ACTIVITY_LINES, CSV_LINES, LINE_FEED


# The table whose rules say which lines of a feed are set aside, by the feed's columns.
RAW_LINES = {LINE_FEED: "event_lines", ACTIVITY_LINES: "activity_lines", CSV_LINES: "ride_lines"}


def _params(pairs: list[str]) -> dict:
    out = {}
    for p in pairs or []:
        k, _, v = p.partition("=")
        try:
            out[k] = ast.literal_eval(v)
        except (ValueError, SyntaxError):
            out[k] = v
    return out


def _run(args) -> None:
    spark = build_session(f"tidewater-{args.job}")
    if args.job not in catalog.JOBS:
        sys.exit(f"unknown job {args.job}; see 'list'")
    if args.quarantine and args.job not in catalog.QUARANTINES:
        sys.exit(f"{args.job} sets no lines aside; quarantines: {', '.join(sorted(catalog.QUARANTINES))}")
    result = catalog.JOBS[args.job](spark, args.tables, **_params(args.param))
    if args.quarantine:
        catalog.QUARANTINES[args.job](spark, args.tables).write.mode("append").parquet(args.quarantine)
    if args.lines:
        lines = catalog.report_lines(args.job, result)
        if args.out:
            lines.write.mode("overwrite").text(args.out)
        else:
            lines.show(args.show, truncate=False)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def _live(args) -> None:
    from tidewater.operators.activity import parse_activity
    from tidewater.functions.timefmt import parse_interval
    from tidewater.operators.eventtime import with_window
    from tidewater.operators.quarantine import set_aside
    from tidewater.operators.records import parse_key_values, parse_values
    from tidewater.sources import lines as src
    from pyspark.sql import functions as F

    from tidewater.operators.activity import stale_records
    from tidewater.operators.taxi import valid_rides
    from tidewater.live import activity as live_activity, alerts, dispatch, monitors, replay, windows, words
    from tidewater.live.runner import run_available

    spark = build_session(f"tidewater-live-{args.job}")

    def tagged(feed, key="orgId", size="10 seconds"):
        rows = parse_values(feed, key=key).filter("status = 'accepted'")
        return with_window(rows, "received_at", parse_interval(size)).select(
            "seq", "key", "value", "window_start", "window_end")

    feeds = {
        "keyed_threshold_alerts": (src.LINE_FEED, lambda s, **p: alerts.keyed_threshold_alerts(parse_key_values(s), **p)),
        "global_threshold_alerts": (src.LINE_FEED, lambda s, **p: alerts.global_threshold_alerts(parse_key_values(s), **p)),
        "running_reading_sum": (src.LINE_FEED, lambda s, **p: alerts.running_sum(parse_key_values(s), **p)),
        "bounded_disorder_windows": (src.LINE_FEED, lambda s, **p: replay.bounded_disorder_windows(parse_key_values(s), **p)),
        "processing_time_windows": (src.LINE_FEED,
                                    lambda s, **p: windows.arrival_time_windows(parse_key_values(s), **p)),
        "org_value_window_tagging": (src.LINE_FEED, tagged),
        "allowed_lateness_firings": (src.LINE_FEED,
                                     lambda s, **p: replay.allowed_lateness_firings(parse_key_values(s), **p)),
        "windowed_word_counts": (src.TEXT_LINES, windows.windowed_word_counts),
        "short_word_running_counts": (src.TEXT_LINES, words.short_word_running_counts),
        "long_word_feed": (src.TEXT_LINES, words.long_word_feed),
        "parse_event_lines": (src.LINE_FEED, lambda s, **p: parse_key_values(s).select(
            "seq", "received_at", "key", "value", "malformed")),
        "stale_activity_records": (src.ACTIVITY_LINES, lambda s, **p: stale_records(
            parse_activity(s).filter("accepted"), **p).select("line_id", "org_id", "updated_at", "idle_seconds")),
        "session_backfill": (src.SESSION_EVENTS, replay.session_backfill),
        "overdue_rides": (src.CSV_LINES, lambda s, **p: dispatch.overdue_rides(valid_rides(s, normalize_iso=True), **p)),
        "org_burst_alerts": (src.ACTIVITY_LINES,
                             lambda s, **p: live_activity.org_burst_alerts(parse_activity(s).filter("accepted"), **p)),
        "org_risk_report": (src.ACTIVITY_LINES,
                            lambda s, **p: live_activity.org_risk_report(parse_activity(s).filter("accepted"), **p)),
        "inactive_orgs_live": (src.ACTIVITY_LINES,
                               lambda s, **p: monitors.inactivity_monitor(parse_activity(s).filter("accepted"), **p)),
    }
    if args.job not in feeds:
        sys.exit(f"no live form for {args.job}; feeds: {', '.join(sorted(feeds))}")
    schema, job = feeds[args.job]
    raw = "number_lines" if args.job == "org_value_window_tagging" else RAW_LINES.get(schema)
    if args.quarantine and not raw:
        sys.exit(f"{args.job} sets no lines aside")
    sink = "text" if args.lines else "parquet"

    def render(result):
        if args.lines and args.job in catalog.REPORT_LINES:
            return catalog.report_lines(args.job, result).select(F.col("line").alias("value"))
        if args.lines:
            return result.select(F.to_json(F.struct(*result.columns)).alias("value"))
        return result

    def run(frame):
        built = job(frame, **_params(args.param))
        if isinstance(built, tuple):
            replay.run_replay(*built, args.checkpoint, args.out, sink, render)
        else:
            run_available(render(built), os.path.join(args.checkpoint, "query"), sink, args.out)

    feed = src.line_feed(spark, args.input, schema, max_files_per_trigger=args.files_per_batch)
    if args.quarantine:
        # A query of its own, so that each line is written once, whatever the job does when it restarts.
        run_available(set_aside(feed, raw), os.path.join(args.checkpoint, "quarantine"), "parquet", args.quarantine)
    # Always a source of the query, since a checkpoint's sources cannot change later.
    marker_dir = os.path.join(args.checkpoint, "end_of_input")
    feed = windows.with_end_marker(spark, feed, marker_dir)
    run(feed)
    if args.end_of_input:
        key, seconds = windows.END_MARKER_KEY, windows.END_OF_INPUT_SECONDS
        if args.job == "session_backfill":
            row = {"event_seq": 1 << 62, "key": key, "ts_ms": seconds * 1000, "weight": 0}
        else:
            # Later than any arrival, so windows of arrival time close as well.
            row = {"seq": 1 << 62, "line": f"{key},{seconds}",
                   "received_at": datetime.datetime(2200, 1, 1, tzinfo=datetime.timezone.utc)}
        windows.close_at_end(spark, feed.schema, marker_dir, row)
        run(feed)  # moves the watermark
        run(feed)  # Spark's own windows close in the run after that


def _merge(args) -> None:
    from pyspark.sql import functions as F

    from tidewater.plans import activity, taxi
    from tidewater.sources.tables import merge_counts, merge_latest

    spark = build_session(f"tidewater-merge-{args.target}")
    if args.target == "drivers":
        rides = taxi.ride_rows(spark, args.tables)
        if args.file:
            rides = rides.filter(F.col("file_name") == args.file)
        batch = rides.select("driver_id", "line_id", "is_start", "minutes", "ride_id", "taxi_id", "file_name")
        version = merge_latest(spark, args.table, batch, "driver_id", "line_id")
    else:
        rows = activity.activity_rows(spark, args.tables)
        if args.from_line is not None:
            rows = rows.filter(F.col("line_id") >= args.from_line)
        if args.to_line is not None:
            rows = rows.filter(F.col("line_id") < args.to_line)
        version = merge_counts(spark, args.table, rows, "org_id", "line_id", "updated_at")
    print(f"{args.table}: version {version}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a batch job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="output path (parquet, or text with --lines)")
    run.add_argument("--lines", action="store_true", help="write the job's report lines")
    run.add_argument("--quarantine", help="append rejected input records here")
    run.add_argument("--param", action="append", help="job parameter as NAME=VALUE")
    run.add_argument("--show", type=int, default=20)
    feed = sub.add_parser("live", help="run the live form of a job over available input")
    feed.add_argument("job")
    feed.add_argument("--input", required=True)
    feed.add_argument("--checkpoint", required=True)
    feed.add_argument("--out", required=True)
    feed.add_argument("--quarantine", help="keep rejected input lines here, with the reason")
    feed.add_argument("--end-of-input", action="store_true", help="close all windows when input ends")
    feed.add_argument("--param", action="append", help="job parameter as NAME=VALUE")
    feed.add_argument("--files-per-batch", type=int, help="read at most so many new files at once")
    feed.add_argument("--lines", action="store_true", help="write report lines as text instead of parquet")
    merge = sub.add_parser("merge", help="merge a batch into a stored driver or organisation table")
    merge.add_argument("target", choices=["drivers", "orgs"])
    merge.add_argument("--tables", required=True)
    merge.add_argument("--table", required=True, help="path of the stored table")
    merge.add_argument("--file", help="ride file_name of the batch (drivers)")
    merge.add_argument("--from-line", type=int, help="first line_id of the batch (orgs)")
    merge.add_argument("--to-line", type=int, help="line_id after the batch (orgs)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(catalog.JOBS):
            print(name)
    elif args.command == "run":
        _run(args)
    elif args.command == "merge":
        _merge(args)
    else:
        _live(args)


if __name__ == "__main__":
    main()
