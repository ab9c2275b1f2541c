"""Line-oriented inputs: text files, delimited records and line feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from tidewater.functions.parsing import field, split_fields

# Schemas of the stored line tables, as the jobs receive them.
LINE_FEED = "seq bigint, received_at timestamp, line string"
TEXT_LINES = "line_id bigint, file_name string, line_no int, received_at timestamp, line string"
CSV_LINES = "line_id bigint, file_name string, line string"
ACTIVITY_LINES = "line_id bigint, received_at timestamp, line string"
SESSION_EVENTS = "event_seq bigint, key string, ts_ms bigint, weight int"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line: file_name, line and ``seq``, an integer in
    order of the files' names and of the lines in each.

    Spark reads files in splits, in no certain order.  The splits are numbered
    first; their list has one row for each, however many lines they hold.
    """
    split = [F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_tw_start")]
    place = F.row_number().over(Window.orderBy("file_name", "_tw_start")).cast("bigint")
    splits = spark.read.text(path).select(*split).distinct().withColumn("_tw_split", place)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the row in its task
    lines = spark.read.text(path).select(*split, row.alias("_tw_row"), F.col("value").alias("line"))
    return lines.join(splits, ["file_name", "_tw_start"]).select(
        "file_name", "line", (F.shiftleft("_tw_split", 33) + F.col("_tw_row")).alias("seq"))


def read_delimited(df: DataFrame, line: str, sep: str, names: Sequence[str],
                   types: Sequence[str] | None = None) -> DataFrame:
    """Typed columns taken by position from headerless delimited text (no
    quoting, no trimming, trailing empty fields dropped).  Values that do not
    convert become null; use the parsing helpers for strict rules."""
    parts = split_fields(line, sep)
    cols = []
    for i, name in enumerate(names):
        c = field(parts, i + 1)
        if types and types[i] and types[i] != "string":
            c = c.try_cast(types[i])
        cols.append(c.alias(name))
    return df.select("*", *cols)


def line_feed(spark: SparkSession, path: str, schema: str | StructType = LINE_FEED, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded feed of records from files landing in ``path``.

    A file source is parallel and replayable from a checkpoint, unlike a
    socket.  ``fmt`` is any file format Spark reads ('parquet', 'json',
    'text', ...); text feeds give a single ``value`` column.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "text":
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
