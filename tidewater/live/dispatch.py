"""Overdue rides, reported while ride records arrive."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor

from tidewater.functions.timefmt import MICROS_PER_SECOND, parse_interval
from tidewater.operators.trips import END, START, ride_clock
from tidewater.live.state import keep_rows, with_state

RIDE = "ride_id bigint, driver_id string, taxi_id string, second bigint, line_id bigint"
ALERT = "ride_id bigint, driver_id string, taxi_id string, second bigint, reported_at bigint"
DAY = 86_400
EARLIEST, LATEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class OpenRides(StatefulProcessor):
    """The rides of one group that have begun, and the clock that all groups share.

    A ride leaves with its end record or its alert.  Its id is remembered for
    ``remember`` seconds of the clock, so that a repeated start record does not
    begin it anew; once a day of the clock, older ids are dropped.
    """

    def __init__(self, limit_seconds: int, remember: int) -> None:
        self.limit, self.remember = limit_seconds, remember

    def init(self, handle) -> None:
        self.clock = handle.getValueState("clock", "second bigint")
        self.rides = handle.getListState("rides", RIDE)
        self.closed = handle.getMapState("closed", "ride_id bigint", "second bigint")

    def handleInputRows(self, key, rows, timerValues):
        names = [part.split()[0] for part in RIDE.split(", ")]
        fresh = pd.concat(list(rows), ignore_index=True).sort_values("line_id", kind="stable")
        before = self.clock.get()[0] if self.clock.exists() else EARLIEST
        clock = np.maximum.accumulate(np.append(before, fresh["second"].to_numpy(np.int64)))
        lines = np.append(EARLIEST, fresh["line_id"].to_numpy(np.int64))
        now = int(clock[-1])
        self.clock.update((now,))
        if now // DAY > before // DAY:
            for ride in [ride for ride, closed in self.closed.iterator() if closed[0] < now - self.remember]:
                self.closed.removeKey(ride)

        fresh = fresh[fresh["own"]]
        open_ = pd.DataFrame([tuple(r) for r in self.rides.get()] if self.rides.exists() else [], columns=names)
        begun = fresh.loc[fresh["is_start"] == START, names].drop_duplicates("ride_id")
        begun = begun[~begun["ride_id"].isin(open_["ride_id"])]
        begun = begun[np.array([not self.closed.containsKey((int(i),)) for i in begun["ride_id"]], bool)]
        rides = pd.concat([open_, begun], ignore_index=True) if len(open_) else begun.reset_index(drop=True)
        ends = fresh[fresh["is_start"] == END].drop_duplicates("ride_id").set_index("ride_id")["line_id"]

        due = np.searchsorted(clock, rides["second"].to_numpy(np.int64) + self.limit, "right")
        passed = np.append(lines, LATEST)[due]
        reported = np.maximum(passed, rides["line_id"].to_numpy(np.int64))
        ended = np.array([ends.get(i, LATEST) for i in rides["ride_id"]], np.int64)
        overdue = (due < len(lines)) & (ended > reported)
        leaves = overdue | (ended < LATEST)
        for ride in {*rides["ride_id"][leaves].tolist(), *ends.index.tolist()}:
            self.closed.updateValue((int(ride),), (now,))
        keep_rows(self.rides, [(int(r[0]), r[1], r[2], int(r[3]), int(r[4]))
                               for r in rides[~leaves].itertuples(index=False)])
        if overdue.any():
            yield rides[overdue].assign(reported_at=reported[overdue])[[*names[:4], "reported_at"]]

    def close(self) -> None:
        pass


def overdue_rides(rides: DataFrame, limit_seconds: int = 7200, groups: int = 32, remember: str = "7 days") -> DataFrame:
    """Live form of ``operators.trips.overdue``: the same alerts, each written once.

    Rides are spread over ``groups`` by their id.  All groups also get the
    records that tell a later time than those before them, so that each knows
    the common clock line by line, however the input is cut into files.
    """
    own = ride_clock(rides).select("line_id", "second", "is_start", "ride_id", "driver_id",
                                   F.col("taxi_id").cast("string").alias("taxi_id"), F.lit(True).alias("own"),
                                   F.pmod(F.xxhash64("ride_id"), F.lit(groups)).cast("int").alias("part"))

    def with_clock(frames):
        for frame in frames:
            yield frame
            told = frame.sort_values("line_id")
            later = told[told["second"] > told["second"].cummax().shift(fill_value=EARLIEST)].assign(own=False)
            for part in range(groups if len(later) else 0):
                yield later.assign(part=np.int32(part))

    found = with_state(own.mapInPandas(with_clock, own.schema), ["part"],
                       OpenRides(limit_seconds, parse_interval(remember) // MICROS_PER_SECOND), ALERT)
    return found.select("ride_id", "driver_id", F.col("taxi_id").cast("bigint").alias("taxi_id"),
                        F.timestamp_seconds("second").alias("start_time"), "reported_at")
