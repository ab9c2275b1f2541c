"""Organisation activity judged while records arrive.

Records are grouped by organisation and hour of their update time, so a busy
organisation is spread over its hours.  A record near the end of an hour also
goes to the next one, which looks back at it.  A group's state is one row for
each of its seconds; it is dropped when the arrival clock has moved on by
``remember`` since the group's last record.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor

from tidewater.operators.activity import is_stale
from tidewater.live.state import columns_in_order, keep_rows, with_state

HOUR = 3600
NEVER = np.iinfo(np.int64).max

RISKS = "line_id bigint, org_id string, updated_at bigint, risks bigint, very_active boolean, inactive boolean"
BURSTS = "org_id string, second bigint, risks bigint"


class OrganisationHour(StatefulProcessor):
    """Knows for each second of the group its records and the line that made it risky."""

    def __init__(self, limit: int, lookback: int, max_risks: int) -> None:
        self.limit, self.lookback, self.max_risks = limit, lookback, max_risks

    def init(self, handle) -> None:
        self.handle = handle
        self.seconds = handle.getListState("seconds", "second bigint, n bigint, since bigint")
        self.expiry = handle.getValueState("expiry", "ms bigint")

    def risks(self, second: np.ndarray, line: np.ndarray, risky: np.ndarray, since: np.ndarray) -> np.ndarray:
        """Risky seconds that each record sees: those within its look-back, known by its line."""
        order = np.argsort(second, kind="stable")
        seen = np.zeros(len(second), np.int64)
        starts = np.searchsorted(second[order], risky, "left")
        ends = np.searchsorted(second[order], risky + self.lookback, "right")
        for start, end, known in zip(starts, ends, since):
            rows = order[start:end]
            seen[rows] += line[rows] >= known
        return seen

    def handleInputRows(self, key, rows, timerValues):
        line, second, stale, arrived = columns_in_order(rows, ["line_id"], "updated_at", "stale", "arrived_ms")
        held = np.array([tuple(r) for r in self.seconds.get()] if self.seconds.exists() else [], np.int64).reshape(-1, 3)
        known, n, since = held.T
        order = np.argsort(second, kind="stable")  # by second, then by line
        fresh, first, count = np.unique(second[order], return_index=True, return_counts=True)
        every = np.union1d(known, fresh)
        total, risky_since = np.zeros(len(every), np.int64), np.full(len(every), NEVER)
        place = np.searchsorted(every, known)
        total[place], risky_since[place] = n, since
        place = np.searchsorted(every, fresh)
        needed = self.limit - total[place]  # records before the one that makes the second risky
        turns = (needed >= 0) & (needed < count)
        risky_since[place[turns]] = line[order][first[turns] + needed[turns]]
        total[place] += count
        keep_rows(self.seconds, list(zip(every.tolist(), total.tolist(), risky_since.tolist())))
        expiry = int(arrived.max())
        if self.expiry.exists():
            expiry = max(expiry, self.expiry.get()[0])
            self.handle.deleteTimer(self.expiry.get()[0])
        self.expiry.update((expiry,))
        self.handle.registerTimer(expiry)
        risky = risky_since < NEVER
        own = second // HOUR == key[1]
        yield from self.report(key, line[own], second[own], stale[own].astype(bool), every[risky], risky_since[risky],
                               known[known // HOUR == key[1]], known[since < NEVER])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        self.seconds.clear()
        self.expiry.clear()
        return iter(())

    def close(self) -> None:
        pass


class RecordRisks(OrganisationHour):
    """Records at whose arrival the organisation is very active or inactive."""

    def report(self, key, line, second, stale, risky, since, known, known_risky):
        risks = self.risks(second, line, risky, since)
        active = risks > self.max_risks
        told = active | stale
        if told.any():
            yield pd.DataFrame({"line_id": line[told], "org_id": key[0], "updated_at": second[told],
                                "risks": risks[told], "very_active": active[told], "inactive": stale[told]})


class BurstAlerts(OrganisationHour):
    """Seconds with a burst, again whenever later records raise their risks."""

    def report(self, key, line, second, stale, risky, since, known, known_risky):
        def alerts(seconds, among):
            risks = self.risks(seconds, np.zeros(len(seconds)), among, np.zeros(len(among)))
            return {s: r for s, r in zip(seconds.tolist(), risks.tolist()) if r > self.max_risks}

        before, now = alerts(known, known_risky), alerts(np.union1d(known, second), risky)
        found = [(key[0], s, r) for s, r in now.items() if before.get(s) != r]
        if found:
            yield pd.DataFrame(found, columns=["org_id", "second", "risks"])


def _by_hour(activity: DataFrame, processor: OrganisationHour, schema: str, idle: int, remember: str) -> DataFrame:
    hour = F.floor(F.col("updated_at") / F.lit(HOUR)).cast("bigint")
    reaches = F.floor(F.try_add("updated_at", F.lit(processor.lookback)) / F.lit(HOUR)).cast("bigint")
    rows = (activity.withWatermark("received_at", remember)
                    .select("received_at", "org_id", "line_id", "updated_at",
                            is_stale("received_at", idle).cast("int").alias("stale"),
                            F.unix_millis("received_at").alias("arrived_ms"),
                            F.explode(F.array_distinct(F.array(hour, F.coalesce(reaches, hour)))).alias("hour")))
    return with_state(rows, ["org_id", "hour"], processor, schema, "eventTime")


def org_risk_report(activity: DataFrame, limit: int = 50, lookback: int = 60, max_risks: int = 40, idle: int = 60,
                    remember: str = "7 days") -> DataFrame:
    """Live form of ``operators.activity.risk_report``, with the same decisions."""
    return _by_hour(activity, RecordRisks(limit, lookback, max_risks), RISKS, idle, remember)


def org_burst_alerts(activity: DataFrame, limit: int = 50, lookback: int = 60, max_risks: int = 40,
                     remember: str = "7 days") -> DataFrame:
    """Burst alerts over all records however late they arrive.

    A late record can only add risky seconds, so an alert is written when it
    arises and again when its ``risks`` grow: the greatest value holds.
    """
    return _by_hour(activity, BurstAlerts(limit, lookback, max_risks), BURSTS, 0, remember)
