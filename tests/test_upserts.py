"""Merging batches into stored tables gives the whole-input result and is idempotent."""

import os

from tests.support import data_dir, normalize
from tidewater.plans import taxi
from tidewater.sources.tables import merge_latest, read_current


def test_driver_table_merge(spark, scratch_dir):
    base = data_dir("sf0.01")
    rides = taxi.ride_rows(spark, base).select("driver_id", "line_id", "is_start", "minutes", "ride_id",
                                              "taxi_id", "file_name")
    files = [r.file_name for r in rides.select("file_name").distinct().orderBy("file_name").collect()]
    table = os.path.join(scratch_dir, "drivers")
    for i, f in enumerate(files):
        merge_latest(spark, table, rides.filter(rides.file_name == f), "driver_id", "line_id")
        if i == 1:
            before = normalize(read_current(spark, table).collect())
            merge_latest(spark, table, rides.filter(rides.file_name == f), "driver_id", "line_id")
            assert normalize(read_current(spark, table).collect()) == before
    final = read_current(spark, table).select(*taxi.driver_state_upsert(spark, base).columns)
    assert normalize(final.collect()) == normalize(taxi.driver_state_upsert(spark, base).collect())
