"""Trips: the start record, the end record and the fare of a ride in one row,
and what the fleet's dispatchers ask of them.

Ride rows are those of ``taxi.classify_rides`` with a ride id.  Of several
records of one kind the last to arrive holds for a trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater.functions.parsing import field, floored_hundredths, split_fields
from tidewater.operators.ordering import DEFAULT_ROWS_PER_BLOCK, find_hot_keys, running_aggregate
from tidewater.operators.taxi import latest_per_key

START, END = "START", "END"
COMPLETE, NO_END, NO_START = "complete", "no_end", "no_start"


def build_trips(rides: DataFrame, fares: DataFrame | None = None, end_fields: Sequence[str] = ()) -> DataFrame:
    """One row per ride id with a start or an end record.

    Rides are grouped once; the fares are reduced to one per ride before they
    are joined on the same key.  ``end_fields`` names further columns to take
    from the end record.  Without ``fares`` the two fare columns are left out.
    """
    def last(kind: str, *cols: str) -> Column:
        return F.max_by(F.struct(*cols), F.when(F.col("is_start") == kind, F.col("line_id"))).alias(kind)

    own = ["driver_id", "taxi_id", "start_time"]
    paired = (rides.filter(F.col("ride_id").isNotNull() & F.col("is_start").isin(START, END)).groupBy("ride_id")
                   .agg(last(START, *own), last(END, *own, "end_time", "minutes", *end_fields)))
    start, end = F.col(START), F.col(END)
    trips = paired.select(
        "ride_id", *[F.when(end.isNotNull(), end[c]).otherwise(start[c]).alias(c) for c in own],
        end["end_time"].alias("end_time"), end["minutes"].alias("minutes"),
        F.when(end.isNull(), NO_END).when(start.isNull(), NO_START).otherwise(COMPLETE).alias("status"),
        *[end[c].alias(c) for c in end_fields])
    if fares is None:
        return trips
    paid = latest_per_key(fares.filter(F.col("ride_id").isNotNull()), ["ride_id"], "line_id",
                          ["payment_type", "total_amount"]).drop("line_id")
    return trips.join(paid, "ride_id", "left")


def under_way(trips: DataFrame) -> DataFrame:
    """Trips that last for some time: they are under way from their start up to,
    but not including, their end."""
    return trips.filter(F.col("end_time") > F.col("start_time"))


def load_by_hour(trips: DataFrame) -> DataFrame:
    """(hour, started, ended, peak) for each hour in which a trip starts or ends.

    Starts and ends are first summed per second.  The number of trips under way
    is then a running sum within each hour, on top of what the hours before left:
    the only table that is ordered as a whole has one row per hour.
    """
    moves = F.inline(F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("step")),
                             F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("step"))))
    seconds = (under_way(trips).select(moves).groupBy(F.unix_seconds("at").alias("second"))
               .agg(F.count_if(F.col("step") > 0).alias("started"), F.count_if(F.col("step") < 0).alias("ended"),
                    F.sum("step").alias("change"))
               .withColumn("hour", F.col("second") - F.pmod("second", F.lit(3600))))
    within = Window.partitionBy("hour").orderBy("second")
    hours = (seconds.withColumn("load", F.sum("change").over(within)).groupBy("hour")
                    .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"),
                         F.sum("change").alias("change"), F.max("load").alias("most"), F.min("second").alias("first")))
    hours = running_aggregate(hours, "change", "sum", ["hour"], inclusive=False, out="before",
                              width=3600.0 * DEFAULT_ROWS_PER_BLOCK)
    before = F.coalesce("before", F.lit(0))
    # Trips of earlier hours count by themselves until the first start or end.
    peak = F.greatest(before + F.col("most"), F.when(F.col("first") > F.col("hour"), before).otherwise(0))
    return hours.select(F.timestamp_seconds("hour").alias("hour"), "started", "ended", peak.alias("peak"))


def ride_clock(rides: DataFrame) -> DataFrame:
    """Rows of known rides with ``second``, the time their record tells: the
    start of a START record and the end of an END record."""
    at = F.when(F.col("is_start") == START, F.col("start_time")).when(F.col("is_start") == END, F.col("end_time"))
    return rides.filter("ride_id is not null").withColumn("second", F.unix_seconds(at)).filter("second is not null")


def overdue(rides: DataFrame, limit_seconds: int = 7200) -> DataFrame:
    """Rides without an end record when the clock passes their start by more
    than ``limit_seconds``: (ride_id, driver_id, taxi_id, start_time, reported_at).

    The clock is the latest time that any record has told so far, in order of
    ``line_id``.  It passes a deadline with the first line that tells a later
    time.  That line is a running minimum over the distinct seconds, from the
    last one back, so rides themselves are only grouped by their id.
    """
    rows = ride_clock(rides)
    told = rows.groupBy("second").agg(F.min("line_id").alias("line"))
    is_start, is_end = F.col("is_start") == START, F.col("is_start") == END
    first = F.min_by(F.struct("line_id", "driver_id", "taxi_id", "start_time", "second"),
                     F.when(is_start, F.col("line_id"))).alias("first")
    begun = (rows.groupBy("ride_id").agg(first, F.min(F.when(is_end, F.col("line_id"))).alias("end_line"))
                 .filter("first is not null").withColumn("deadline", F.col("first.second") + limit_seconds))
    asked = begun.select(F.col("deadline").alias("second")).distinct()
    steps = (told.withColumn("told", F.lit(1))
                 .unionByName(asked.withColumn("told", F.lit(0)), allowMissingColumns=True)
                 .withColumn("back", -F.col("second")))
    # At equal seconds a deadline comes first: only later times pass it.
    # A second has two rows at most, so blocks of a fixed width need no count.
    passed = (running_aggregate(steps, "line", "min", ["back", "told"], out="passed_by",
                                width=float(DEFAULT_ROWS_PER_BLOCK)).filter("told = 0")
              .select(F.col("second").alias("deadline"), "passed_by").filter("passed_by is not null"))
    found = begun.join(passed, "deadline").withColumn("reported_at", F.greatest("first.line_id", "passed_by"))
    return (found.filter(F.col("end_line").isNull() | (F.col("end_line") > F.col("reported_at")))
                 .select("ride_id", "first.driver_id", "first.taxi_id", "first.start_time", "reported_at"))


def count_overlaps(trips: DataFrame) -> DataFrame:
    """Trips during which the same taxi was also on another trip, with ``overlaps``
    and ``other_driver_overlaps``, the number of such trips.

    No pairs are formed.  Of a taxi's trips, those that overlap one are those
    that start before its end, less those that end by its start, less itself.
    Both numbers are running counts over the taxi's starts and ends.
    """
    trips = under_way(trips.filter("taxi_id is not null"))
    # At equal times ends come first: trips that only touch do not overlap.
    moves = F.inline(F.array(F.struct(F.col("end_time").alias("at"), F.lit(0).alias("begins")),
                             F.struct(F.col("start_time").alias("at"), F.lit(1).alias("begins"))))
    moments = trips.select("ride_id", "taxi_id", "driver_id", moves).withColumn("at", F.unix_seconds("at"))
    one_start = 1 << 31  # starts are counted in the upper half of a number, ends in the lower
    step = F.when(F.col("begins") == 1, F.lit(one_start)).otherwise(F.lit(1)).cast("bigint")
    order = ["at", "begins", "ride_id"]
    busy = find_hot_keys(moments, ["taxi_id"], order_col="at")
    counted = running_aggregate(moments, step, "sum", order, ["taxi_id"], out="of_taxi", hot_keys=busy)
    # Without a busy taxi there is no busy driver of one either.
    counted = running_aggregate(counted, step, "sum", order, ["taxi_id", "driver_id"], out="of_driver",
                                hot_keys=None if busy[0] else busy)

    def others(count: str) -> Column:
        started = F.max(F.when(F.col("begins") == 0, F.floor(F.col(count) / one_start)))
        ended = F.max(F.when(F.col("begins") == 1, F.pmod(count, F.lit(one_start))))
        return (started - ended - 1).cast("bigint")

    found = counted.groupBy("ride_id").agg(others("of_taxi").alias("overlaps"), others("of_driver").alias("same"))
    return (trips.join(found.filter("overlaps > 0"), "ride_id")
                 .withColumn("other_driver_overlaps", F.col("overlaps") - F.col("same")))


def with_area(trips: DataFrame, longitude: int, latitude: int, prefix: str = "") -> DataFrame:
    """Add ``x`` and ``y``, the square of 0.01 degrees that holds a place of the
    ride line: null unless both fields are valid numbers."""
    parts = split_fields("line", ",")
    x, y = floored_hundredths(field(parts, longitude), 180), floored_hundredths(field(parts, latitude), 90)
    return trips.withColumns({f"{prefix}x": F.when(y.isNotNull(), x), f"{prefix}y": F.when(x.isNotNull(), y)})


def flows(trips: DataFrame) -> DataFrame:
    """Trips, mean minutes and income between every pair of areas (trips with
    the ``line`` of their end record)."""
    placed = with_area(with_area(trips.filter("line is not null"), 5, 6, "from_"), 7, 8, "to_")
    return (placed.filter("from_x is not null and to_x is not null").groupBy("from_x", "from_y", "to_x", "to_y")
                  .agg(F.count(F.lit(1)).alias("trips"), F.avg("minutes").alias("mean_minutes"),
                       F.sum("total_amount").cast("decimal(18,2)").alias("income")))


def waits(trips: DataFrame) -> DataFrame:
    """(x, y, trips, last_trips, median_wait_minutes) of the areas where trips end.

    A taxi's next trip is a running minimum over its starts from the last one
    back, read at the moment at which each trip ends.
    """
    trips = trips.filter("taxi_id is not null")
    starts = trips.select("taxi_id", "ride_id", F.unix_seconds("start_time").alias("start"), F.lit(0).alias("asks"))
    ends = with_area(under_way(trips), 7, 8).select("taxi_id", "ride_id", "x", "y", F.unix_seconds("end_time").alias("end"),
                                                    F.lit(1).alias("asks"))
    moments = starts.unionByName(ends, allowMissingColumns=True).withColumn("back", -F.coalesce("start", "end"))
    # At equal times starts come first: a trip may begin the second the last one ends.
    found = running_aggregate(moments, "start", "min", ["back", "asks", "ride_id"], ["taxi_id"], out="next")
    wait = (F.col("next") - F.col("end")) / 60
    return (found.filter("asks = 1 and x is not null").groupBy("x", "y")
                 .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("next").isNull()).alias("last_trips"),
                      F.median(wait).alias("median_wait_minutes")))
