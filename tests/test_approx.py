"""Approximate jobs stay within their stated error of exact answers."""

import math

import numpy as np
import pytest

from tests.support import data_dir
from tidewater.plans import events, readings, sessions, taxi, words


def rank_ok(values, got, q, n):
    """The returned value's rank span among sorted values lies within 1 % of n
    of q * n; groups under 100 values must give the smallest value whose rank
    reaches q * n."""
    values = np.sort(np.asarray(values))
    if n < 100:
        idx = max(0, math.ceil(q * n) - 1)
        return got == values[idx]
    lo = np.searchsorted(values, got, side="left") + 1
    hi = np.searchsorted(values, got, side="right")
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_reading_quantiles(spark, base):
    got = readings.approx_reading_quantiles(spark, base).toPandas()
    rows = readings.reading_rows(spark, base).toPandas()
    groups = rows.groupby("key")["value"].apply(list)
    for r in got.itertuples():
        vals = groups[r.key]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert rank_ok(vals, v, q, len(vals)), (r.key, q)


def test_arrival_delay_quantiles(spark, base):
    got = events.approx_arrival_delay_quantiles(spark, base).toPandas()
    rows = events.event_rows(spark, base).filter("not malformed").toPandas()
    recv = rows["received_at"].astype("datetime64[us]").astype("int64") // 1000
    rows["delay"] = recv - rows["value"] * 1000
    groups = rows.groupby("key")["delay"].apply(list)
    for r in got.itertuples():
        vals = groups[r.key]
        assert r.n == len(vals) and r.max_ms == max(vals)
        assert rank_ok(vals, r.p50_ms, 0.5, len(vals)) and rank_ok(vals, r.p99_ms, 0.99, len(vals))


def test_ride_minutes_quantiles(spark, base):
    got = taxi.approx_ride_minutes_quantiles(spark, base).toPandas()
    rides = taxi.ride_rows(spark, base).filter("is_start = 'END'").toPandas()
    rides["day"] = rides["start_time"].dt.date
    groups = rides.groupby("day")["minutes"].apply(list)
    for r in got.itertuples():
        vals = groups[r.day]
        assert r.rides == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, v, q, len(vals))


def test_session_length_quantiles(spark, base):
    got = sessions.approx_session_length_quantiles(spark, base).first()
    s = sessions.sessionize(spark, base).toPandas()
    n = len(s)
    assert got.sessions == n
    dur = (s.session_end - 3 - s.session_start).tolist()
    for q, v in ((0.5, got.p50_events), (0.9, got.p90_events), (0.99, got.p99_events)):
        assert rank_ok(s.n.tolist(), v, q, max(n, 100))
    for q, v in ((0.5, got.p50_ms), (0.9, got.p90_ms), (0.99, got.p99_ms)):
        assert rank_ok(dur, v, q, max(n, 100))


def test_distinct_and_top_words(spark, base):
    freq = words.word_frequency_case_folded(spark, base).toPandas()
    total = int(freq.frequency.sum())
    got = words.approx_distinct_words(spark, base).first()
    assert got.total_words == total
    assert abs(got.approx_distinct - len(freq)) <= 0.02 * len(freq)
    top = words.approx_top_words(spark, base).toPandas()
    truth = dict(zip(freq.word, freq.frequency))
    assert list(top["rank"]) == list(range(1, len(top) + 1)) and top.word.is_unique
    for w, f in zip(top.word, top.frequency):
        assert abs(f - truth[w]) <= 0.0001 * total
    hundredth = sorted(freq.frequency, reverse=True)[99]
    must = {w for w, f in truth.items() if f > hundredth + 0.0002 * total}
    assert must <= set(top.word)
