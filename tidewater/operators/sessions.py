"""Gap-based sessions of timestamped events.

Events of one key belong to the same session while each follows the
previous one (in time order) by at most ``gap``.  The previous time and the
session start are running values per key, computed block-wise over time
(see ``ordering``), so one very busy key is spread over many tasks instead
of one.  Sessions are then a plain grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidewater.operators.ordering import DEFAULT_ROWS_PER_BLOCK, block_index, find_hot_keys, running_aggregate


def assign_sessions(df: DataFrame, key: str = "key", ts: str = "ts_ms", seq: str = "event_seq", gap: int = 3,
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``session_start`` (the smallest time of the row's session) to rows
    with a non-null ``ts``; rows exactly ``gap`` apart share a session."""
    d = df.filter(F.col(ts).isNotNull())
    hot = find_hot_keys(d, [key], rows_per_block, order_col=ts)
    order = [ts, seq]
    d = running_aggregate(d, ts, "max", order, [key], inclusive=False, out="_tw_prev",
                          rows_per_block=rows_per_block, hot_keys=hot)
    starts = F.when(F.col("_tw_prev").isNull() | (F.col(ts) - F.col("_tw_prev") > gap), F.col(ts))
    d = d.withColumn("_tw_start", starts)
    d = running_aggregate(d, "_tw_start", "max", order, [key], inclusive=True, out="session_start",
                          rows_per_block=rows_per_block, hot_keys=hot)
    return d.drop("_tw_prev", "_tw_start")


def sessionize(df: DataFrame, key: str = "key", ts: str = "ts_ms", seq: str = "event_seq", gap: int = 3,
               weight: str | None = None, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """One row per session: key, session_start, session_end (last time +
    ``gap``), last_ts (time of the latest arrival), n, and total_weight when
    ``weight`` is given (null when every weight is null)."""
    d = assign_sessions(df, key, ts, seq, gap, rows_per_block)
    aggs = [F.max(ts).alias("_tw_last_time"), F.max_by(ts, seq).alias("last_ts"), F.count(F.lit(1)).alias("n")]
    if weight:
        aggs.append(F.sum(weight).cast("bigint").alias("total_weight"))
    s = d.groupBy(key, "session_start").agg(*aggs)
    s = s.withColumn("session_end", F.col("_tw_last_time") + F.lit(gap)).drop("_tw_last_time")
    cols = [F.col(key).alias("key"), "session_start", "session_end", "last_ts", "n"]
    return s.select(*cols, *(["total_weight"] if weight else []))


def first_arrivals(df: DataFrame, cols: list[str], seq: str) -> DataFrame:
    """Rows of ``df`` de-duplicated on ``cols`` (null equals null), keeping the
    smallest ``seq`` of each group with all its columns."""
    others = [c for c in df.columns if c not in cols and c != seq]
    agg = F.min_by(F.struct(F.col(seq), *[F.col(c) for c in others]), F.col(seq)).alias("_tw_first")
    g = df.groupBy(*cols).agg(agg)
    return g.select(*[F.col(f"_tw_first.{c}") if c == seq or c in others else F.col(c) for c in df.columns])


BACKFILL_SCHEMA = "key string, session_start bigint, session_end bigint, last_ts bigint, n bigint"


def _replay(gap: int):
    """Replay arrivals against the watermark, one (key, segment) group at a time.

    A session is open while ``last + gap - 1 > watermark``.  A row joins and
    merges every open session of its group within ``gap`` of it; it is
    dropped when it is behind the watermark (``ts + gap - 1 <= watermark``)
    and joins none; otherwise it opens a session.  Input partitions arrive
    sorted by (key, segment, event_seq); a group that straddles two Arrow
    batches is carried into the next one.  Only this per-segment loop runs in
    Python; everything that decides the segments is column expressions.
    """
    import pandas as pd

    def sessions_of(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, segs = pdf["key"].tolist(), pdf["segment"].tolist()
        ts_list = pdf["ts_ms"].astype("int64").tolist()
        wm_list = pdf["watermark"].tolist()
        out = {"key": [], "session_start": [], "session_end": [], "last_ts": [], "n": []}

        def emit(key, sessions_):
            for s in sessions_:
                out["key"].append(key)
                out["session_start"].append(s[0])
                out["session_end"].append(s[1] + gap)
                out["last_ts"].append(s[2])
                out["n"].append(s[3])

        group, open_ = None, []
        for key, seg, ts, wm in zip(keys, segs, ts_list, wm_list):
            if (key, seg) != group:
                if group is not None:
                    emit(group[0], open_)
                group, open_ = (key, seg), []
            has_wm = wm is not None and wm == wm
            if has_wm:
                closed = [s for s in open_ if s[1] + gap - 1 <= wm]
                if closed:
                    emit(key, closed)
                    open_ = [s for s in open_ if s[1] + gap - 1 > wm]
            hits = [s for s in open_ if s[0] - gap <= ts <= s[1] + gap]
            if not hits:
                if not (has_wm and ts + gap - 1 <= wm):
                    open_.append([ts, ts, ts, 1])
                continue
            merged = [min([ts] + [s[0] for s in hits]), max([ts] + [s[1] for s in hits]), ts,
                      1 + sum(s[3] for s in hits)]
            open_ = [s for s in open_ if all(s is not h for h in hits)] + [merged]
        if group is not None:
            emit(group[0], open_)
        return pd.DataFrame({"key": pd.Series(out["key"], dtype=object),
                             **{c: pd.Series(out[c], dtype="int64") for c in
                                ("session_start", "session_end", "last_ts", "n")}})

    def replay(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = (pdf["key"] == pdf["key"].iloc[-1]) & (pdf["segment"] == pdf["segment"].iloc[-1])
            carry = pdf[last]
            body = pdf[~last]
            if len(body):
                yield sessions_of(body)
        if carry is not None and len(carry):
            yield sessions_of(carry)

    return replay


def arrival_watermarks(df: DataFrame, key: str = "key", ts: str = "ts_ms", seq: str = "event_seq", delay: int = 1,
                       seen: int | None = None, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """(event_seq, key, ts_ms, watermark) of the rows with a time: the greatest
    time of all earlier rows minus ``delay``.  ``seen`` is the greatest time
    before all rows of ``df``, if any."""
    d = df.filter(F.col(ts).isNotNull()).select(F.col(seq).alias("event_seq"), F.col(key).alias("key"),
                                                  F.col(ts).alias("ts_ms"))
    d = running_aggregate(d, "ts_ms", "max", ["event_seq"], inclusive=False, out="_tw_gmax",
                          width=block_index(d, "event_seq", rows_per_block), rows_per_block=rows_per_block)
    greatest = F.greatest("_tw_gmax", F.lit(seen).cast("bigint"))
    return d.withColumn("watermark", greatest - F.lit(delay)).drop("_tw_gmax")


def independent_segments(d: DataFrame, gap: int = 3, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``segment`` to rows with watermarks.  A key's state is empty whenever
    all its earlier rows are behind the watermark; those points cut its rows."""
    width = block_index(d, "event_seq", rows_per_block)
    hot = find_hot_keys(d, ["key"], rows_per_block, order_col="event_seq")
    d = running_aggregate(d, "ts_ms", "max", ["event_seq"], ["key"], inclusive=False, out="_tw_kmax", width=width,
                          rows_per_block=rows_per_block, hot_keys=hot)
    cut = F.col("_tw_kmax").isNull() | (F.col("_tw_kmax") + F.lit(gap - 1) <= F.col("watermark"))
    d = d.withColumn("_tw_cut", F.coalesce(cut, F.lit(False)).cast("bigint"))
    return running_aggregate(d, "_tw_cut", "sum", ["event_seq"], ["key"], out="segment", width=width,
                             rows_per_block=rows_per_block, hot_keys=hot)


def replay_segments(d: DataFrame, gap: int = 3) -> DataFrame:
    """Sessions of each segment, from its rows in arrival order."""
    return (d.select("key", "segment", "event_seq", "ts_ms", "watermark")
             .repartition("key", "segment")
             .sortWithinPartitions("key", "segment", "event_seq")
             .mapInPandas(_replay(gap), BACKFILL_SCHEMA))


def backfill_sessions(df: DataFrame, key: str = "key", ts: str = "ts_ms", seq: str = "event_seq", gap: int = 3,
                      delay: int = 1, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Replay stored events in arrival order through an event-time session
    job whose watermark trails the greatest event time seen by ``delay``,
    closing every session at the end of input.

    Unlike ``sessionize``, a late row can be dropped and a closed session is
    final, so arrival order matters.  The watermark is a global running
    maximum (block-wise), and each independent segment of a key is replayed on
    its own, so a busy key is spread over many tasks.
    """
    d = arrival_watermarks(df, key, ts, seq, delay, rows_per_block=rows_per_block)
    return replay_segments(independent_segments(d, gap, rows_per_block), gap)


def retention_by_day(events: DataFrame, key: str = "key", ts_ms: str = "ts_ms") -> DataFrame:
    """(first_day, days_later, users, new_users): how many of the users first seen
    on a UTC day are active so many days later.

    One shuffle by user brings together each user's set of active days, which
    tasks merge before they send it.
    """
    day = F.to_date(F.timestamp_millis(ts_ms))
    users = (events.filter(F.col(ts_ms).isNotNull()).groupBy(key).agg(F.collect_set(day).alias("days"))
                   .withColumn("first_day", F.array_min("days")))
    later = users.select("first_day", F.explode("days").alias("day"))
    counts = (later.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
                   .agg(F.count(F.lit(1)).alias("users")))
    new = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("new_users", new)
