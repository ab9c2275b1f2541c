"""Trips, the fleet's load, overdue rides and risk reports on made-up records,
with results worked out by hand, in batch and live."""

import os

from tests.support import data_dir, normalize
from tests.tables import at, write_tables
from tidewater import cli
from tidewater.plans import readings, trips
from tidewater.sources.lines import ACTIVITY_LINES, CSV_LINES

DAY = "2024-03-04"
UNSET = "1970-01-01 00:00:00"


def ride(kind, ride_id, start, end=None, driver="d1", taxi="9"):
    end_text = UNSET if end is None else f"{DAY} {end}:00"
    return f"{driver},{kind},{end_text},{DAY} {start}:00,0.0,0.0,0.0,0.0,1,{ride_id},{taxi}"


def rides(*lines):
    return [(i + 1, "rides.csv", line) for i, line in enumerate(lines)]


def live(spark, scratch_dir, job, rows, schema, parts, *options):
    """Results of the live job when its input arrives in several runs."""
    inbox, out = os.path.join(scratch_dir, f"{job}-in"), os.path.join(scratch_dir, f"{job}-out")
    size = -(-len(rows) // parts)
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start:start + size], schema).repartition(2).write.mode("append").parquet(inbox)
        cli.main(["live", job, "--input", inbox, "--checkpoint", os.path.join(scratch_dir, f"{job}-ck"), "--out", out,
                  *options])
    return spark.read.format("text" if "--lines" in options else "parquet").load(out)


def test_trips_take_the_last_record_of_each_kind(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, ride_lines=rides(
        ride("START", 1, "09:00", driver="early"), ride("END", 1, "09:00", "09:20"), ride("END", 1, "09:05", "09:30", "d2"),
        ride("START", 2, "10:00"), ride("END", 3, "11:00", "11:10"), ride("OTHER", 4, "12:00", "12:10"),
        ride("END", "", "12:00", "12:10"), "short,row"),
        fare_lines=[(1, "f", f"d7,1,9,{DAY} 09:00:00,CSH,0,0,5.00"), (2, "f", f"d8,1,9,{DAY} 09:00:00,CRD,0,0,7.50"),
                    (3, "f", f"d8,5,9,{DAY} 09:00:00,CRD,0,0,1.00"), (4, "f", "short")])
    found = {r.ride_id: (r.driver_id, r.start_time.strftime("%H:%M"), r.minutes, r.status, r.payment_type,
                         r.total_amount and float(r.total_amount)) for r in trips.trips(spark, base).collect()}
    assert found == {1: ("d2", "09:05", 25, "complete", "CRD", 7.5), 2: ("d1", "10:00", None, "no_end", None, None),
                     3: ("d1", "11:00", 10, "no_start", None, None)}
    rejected = {(r.source, r.line) for r in trips.trip_lines_quarantine(spark, base).collect()}
    assert rejected == {("ride_lines", "short,row"), ("fare_lines", "short")}


def test_load_carries_over_hours(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, ride_lines=rides(
        ride("END", 1, "07:30", "10:05"), ride("END", 2, "09:50", "10:00"), ride("END", 3, "10:00", "10:20"),
        ride("END", 4, "10:30", "10:30"), ride("START", 5, "10:10")))
    found = sorted((r.hour.hour, r.started, r.ended, r.peak) for r in trips.fleet_load_by_hour(spark, base).collect())
    # Ride 1 goes on through the hour from 8, in which nothing starts or ends.
    assert found == [(7, 1, 0, 1), (9, 1, 0, 2), (10, 1, 3, 2)]


def test_overlaps_of_one_taxi(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, ride_lines=rides(
        ride("END", 1, "09:00", "09:30", "a"), ride("END", 2, "09:10", "09:20", "a"), ride("END", 3, "09:20", "09:40", "b"),
        ride("END", 4, "09:40", "09:50", "a"), ride("END", 5, "09:00", "09:50", "a", taxi="8"), ride("END", 6, "09:00", "09:50", taxi="")))
    found = {r.ride_id: (r.overlaps, r.other_driver_overlaps) for r in trips.overlapping_trips(spark, base).collect()}
    assert found == {1: (2, 1), 2: (1, 0), 3: (1, 1)}


def test_areas_and_waits(spark, scratch_dir):
    def placed(ride_id, start, end, *place, taxi="9"):
        fields = ride("END", ride_id, start, end, taxi=taxi).split(",")
        return ",".join([*fields[:4], *place, *fields[8:]])

    base = write_tables(spark, scratch_dir, ride_lines=rides(
        placed(1, "09:00", "09:10", "-73.98", "40.7", "-73.981", "40.709"),
        placed(2, "09:10", "09:20", "-73.98", "40.700", "-73.9899999999999999999999", "40.70"),
        placed(3, "09:25", "09:30", "0.0", "-0.0", "180.01", "5"), placed(4, "09:00", "09:10", "1e1", "5", "-180", "90.000", taxi="8")),
        fare_lines=[(1, "f", f"d1,1,9,{DAY} 09:00:00,CSH,0,0,5.00")])
    flows = [tuple(r) for r in trips.trip_flows_between_areas(spark, base).collect()]
    assert [(*r[:6], str(r[6])) for r in flows] == [(-7398, 4070, -7399, 4070, 2, 10.0, "5.00")]
    waits = {tuple(r) for r in trips.taxi_waits_by_area(spark, base).collect()}
    assert waits == {(-7399, 4070, 2, 0, 2.5), (-18000, 9000, 1, 1, None)}


OVERDUE = rides(
    ride("END", 6, "05:00", "05:10"),       # 1: an end that comes before its start record
    ride("START", 1, "06:00"),              # 2: never ends
    ride("START", 2, "06:00"),              # 3: ends in time
    ride("START", 3, "06:30"),              # 4: ends with the line that passes its deadline
    ride("END", 2, "06:00", "08:00"),       # 5: the clock is exactly two hours on
    ride("START", 6, "05:00"),              # 6
    ride("START", 1, "08:01"),              # 7: passes the deadline of ride 1, whose repeated start changes nothing
    ride("START", 4, "05:30", taxi=""),     # 8: overdue as soon as it begins
    ride("END", 3, "06:30", "08:40"),       # 9
    ride("END", 1, "06:00", "08:50"),       # 10: too late to withdraw the alert
    ride("START", 4, "05:30"),              # 11
    ride("START", 5, "08:50"))              # 12: not overdue by the last line
ALERTS = [(1, "9", "06:00", 7), (4, "None", "05:30", 8)]


def alerts(df):
    return sorted((r.ride_id, str(r.taxi_id), r.start_time.strftime("%H:%M"), r.reported_at) for r in df.collect())


def test_overdue_rides_are_reported_once(spark, scratch_dir):
    base = write_tables(spark, os.path.join(scratch_dir, "tables"), ride_lines=OVERDUE)
    assert alerts(trips.overdue_rides(spark, base)) == ALERTS
    assert alerts(live(spark, scratch_dir, "overdue_rides", OVERDUE, CSV_LINES, 4)) == ALERTS


def test_live_overdue_rides_equal_the_batch_job(spark, scratch_dir):
    base = data_dir("sf0.01")
    rows = spark.read.parquet(os.path.join(base, "ride_lines.parquet")).orderBy("line_id").collect()
    found = live(spark, scratch_dir, "overdue_rides", rows, CSV_LINES, 2)
    wanted = alerts(trips.overdue_rides(spark, base))
    assert len(wanted) > 20 and alerts(found) == wanted


def activity_lines():
    """Made-up records: 51 in each of 41 seconds in order of time, then odd ones."""
    start = 1709510400 + 3580  # the burst runs over the end of an hour
    lines = [(second, f"busy\t{second}\tx") for second in range(start, start + 41) for _ in range(51)]
    late = [(start + 41, f"busy\t{start}\tx"),       # its own second is the only one it looks back at
            (start + 102, f"busy\t{start + 41}\tx"),  # more than 60 s late, and still in the burst
            (start + 102, f"calm\t{start + 42}\tx"), (start + 103, f"calm\t{start + 42}\tx"), (start, "bad line")]
    return [(i + 1, at(arrived - 1709510400), line) for i, (arrived, line) in enumerate(lines + late)], start
