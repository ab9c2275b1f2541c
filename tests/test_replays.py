"""Jobs without a SQL statement, checked against brute-force Python models."""

import collections
import datetime as dt
import os

import pandas as pd
import pytest

from tests.support import data_dir
from tidewater.operators import sessions as ses
from tidewater.plans import sessions, windows

SCALES = ["sf0.01", "odd"]


def backfill_model(pdf: pd.DataFrame, gap: int = 3, delay: int = 1):
    """Replay the whole feed in one pass, all keys together."""
    pdf = pdf[pdf.ts_ms.notna()].sort_values("event_seq")
    gmax, state, done = None, {}, []
    for key, ts in zip(pdf.key, pdf.ts_ms.astype("int64")):
        wm = None if gmax is None else gmax - delay
        open_ = state.setdefault(key, [])
        if wm is not None:
            done += [(key, *s) for s in open_ if s[1] + gap - 1 <= wm]
            open_[:] = [s for s in open_ if s[1] + gap - 1 > wm]
        hits = [s for s in open_ if s[0] - gap <= ts <= s[1] + gap]
        if hits:
            merged = [min([ts] + [s[0] for s in hits]), max([ts] + [s[1] for s in hits]), ts,
                      1 + sum(s[3] for s in hits)]
            open_[:] = [s for s in open_ if all(s is not h for h in hits)] + [merged]
        elif not (wm is not None and ts + gap - 1 <= wm):
            open_.append([ts, ts, ts, 1])
        gmax = ts if gmax is None else max(gmax, ts)
    for key, open_ in state.items():
        done += [(key, *s) for s in open_]
    return sorted((k, int(a), int(b) + gap, int(c), int(n)) for k, a, b, c, n in done)


@pytest.mark.parametrize("scale", SCALES)
def test_session_backfill_matches_replay(spark, scale):
    base = data_dir(scale)
    if not os.path.isdir(base):
        pytest.skip(base)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = sorted(tuple(r) for r in ses.backfill_sessions(sessions.session_events(spark, base),
                                                             rows_per_block=500).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == backfill_model(pd.read_parquet(os.path.join(base, "session_events.parquet")))


def test_session_backfill_drops_late_rows(spark, scratch_dir):
    from tests.tables import write_tables
    # a@1 opens; b@10 moves the watermark to 9, closing a's session; a@2 is then late and dropped;
    # a@12 is ahead of the watermark and opens a new session; a@9 is late but joins it (9 >= 12 - 3).
    base = write_tables(spark, scratch_dir, session_events=[
        (1, "a", 1, 1), (2, "b", 10, 1), (3, "a", 2, 1), (4, "a", 12, 1), (5, "a", 9, 1)])
    got = sorted(tuple(r) for r in sessions.session_backfill(spark, base).collect())
    assert got == [("a", 1, 4, 1, 1), ("a", 9, 15, 9, 2), ("b", 10, 13, 10, 1)]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_per_window_function_matches_pandas(spark, scale):
    base = data_dir(scale)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "101")
    try:
        got = windows.per_window_function(spark, base).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    from tidewater.plans.events import event_rows
    ev = event_rows(spark, base).toPandas()
    ev["ws"] = (ev["value"] // 3) * 3000
    exp = ev.sort_values("seq").groupby(["key", "ws"]).agg(
        n=("seq", "size"), first_seq=("seq", "first"), last_seq=("seq", "last"), value_sum=("value", "sum"))
    tum = got[got.source == "event_lines"].set_index(["key", "window_start"]).sort_index()
    assert len(tum) == len(exp)
    assert (tum["n"].to_numpy() == exp["n"].to_numpy()).all()
    assert (tum["first_seq"].to_numpy() == exp["first_seq"].to_numpy()).all()
    assert (tum["last_seq"].to_numpy() == exp["last_seq"].to_numpy()).all()
    assert (tum["value_sum"].to_numpy() == exp["value_sum"].to_numpy()).all()
    s = sessions.sessionize(spark, base).toPandas()
    got_s = got[got.source == "session_events"]
    assert sorted(zip(s.key, s.session_start, s.session_end, s.n)) == sorted(
        zip(got_s.key, got_s.window_start, got_s.window_end, got_s.n))


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = collections.defaultdict(list)
    for member, item in edges:
        by_item[item].append(member)
        find(member)
    for members in by_item.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups, items = collections.defaultdict(set), collections.defaultdict(set)
    for m in parent:
        groups[find(m)].add(m)
    for m, i in edges:
        items[find(m)].add(i)
    return {m: (min(groups[find(m)]), len(groups[find(m)]), len(items[find(m)])) for m in parent}


def test_driver_taxi_groups_match_union_find(spark, scratch_dir):
    from tests.tables import write_tables
    from tidewater.plans import taxi
    # Made-up rides: drivers 10-11-12 chained through taxis 1 and 2, 20 alone, 30-31 on taxi 5,
    # and driver 40 with a ride whose taxi id is missing.
    pairs = [("10", 1), ("11", 1), ("11", 2), ("12", 2), ("20", 3), ("20", 4), ("30", 5), ("31", 5), ("12", 2)]
    rides = [(i + 1, "r.csv", f"{d},END,2024-03-04 00:10:00,2024-03-04 00:00:00,0,0,0,0,1,{100 + i},{t}")
             for i, (d, t) in enumerate(pairs)]
    rides.append((99, "r.csv", "40,END,2024-03-04 00:10:00,2024-03-04 00:00:00,0,0,0,0,1,999,"))
    base = write_tables(spark, scratch_dir, ride_lines=rides)
    got = {r.driver_id: (r.group_id, r.group_size, r.taxis) for r in taxi.driver_taxi_groups(spark, base).collect()}
    assert got == union_find_groups([(d, str(t)) for d, t in pairs])
    assert got["12"] == ("10", 3, 2) and got["20"] == ("20", 1, 2)


def test_driver_taxi_groups_at_scale(spark):
    from tidewater.plans import taxi
    base = data_dir("sf0.01")
    edges = [(r.driver_id, r.taxi_id) for r in taxi.ride_rows(spark, base).filter("taxi_id is not null")
             .select("driver_id", "taxi_id").distinct().collect()]
    got = {r.driver_id: (r.group_id, r.group_size, r.taxis) for r in taxi.driver_taxi_groups(spark, base).collect()}
    assert got == union_find_groups(edges)
