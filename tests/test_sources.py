"""Line readers and writers."""

import os

from pyspark.sql import functions as F

from tidewater.operators.ordering import running_aggregate
from tidewater.sources.lines import read_delimited, read_lines
from tidewater.sources.sinks import write_lines


def test_read_lines_keeps_file_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("A,1\nB,2\n\nC,3\n")
    rows = read_lines(spark, path).orderBy("seq").collect()
    assert [r.line for r in rows] == ["A,1", "B,2", "", "C,3"]
    assert all(r.file_name.endswith("in.txt") for r in rows)


def test_line_order_serves_ordered_operators(spark, scratch_dir):
    for name, size in (("b.txt", 30), ("a.txt", 2000), ("c.txt", 700)):  # the largest is read first
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write("".join(f"{name[0]}{i}\n" for i in range(size)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = read_lines(spark, scratch_dir)
        counted = running_aggregate(lines, F.lit(1).cast("bigint"), "sum", ["seq"], out="place", rows_per_block=500)
        found = [r.line for r in counted.orderBy("place").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [f"{name}{i}" for name, size in (("a", 2000), ("b", 30), ("c", 700)) for i in range(size)]


def test_read_delimited_by_position(spark):
    # Made-up delimited lines for the test.
    df = spark.createDataFrame([("test\t1711963101\tQwxyz",), ("x\t12a",), ("y\t20\t\t",)], "line string")
    got = [tuple(r) for r in read_delimited(df, "line", "\t", ["org", "ts", "data"],
                                             ["string", "bigint", "string"]).drop("line").collect()]
    assert got == [("test", 1711963101, "Qwxyz"), ("x", None, None), ("y", 20, None)]


def test_write_lines_round_trip(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    df = spark.createDataFrame([("WC Rain 2",), ("WC SUN 1",)], "line string")
    write_lines(df, "line", out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["WC Rain 2", "WC SUN 1"]
