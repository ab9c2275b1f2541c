"""The lines that the loads of raw feeds and files set aside, with the reason."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from tidewater.operators.activity import parse_activity
from tidewater.operators.records import SET_ASIDE, key_value_rejects, parse_values
from tidewater.operators.taxi import REJECTED, SHORT_ROW, classify_fares, classify_rides

BAD_VALUE = "bad_value"


def _bad_values(lines: DataFrame) -> DataFrame:
    return key_value_rejects(lines).withColumn("reason", F.lit(BAD_VALUE))


def _bad_numbers(lines: DataFrame) -> DataFrame:
    return parse_values(lines).filter(F.col("status") == SET_ASIDE).withColumn("reason", F.lit(BAD_VALUE))


def _short_fares(lines: DataFrame) -> DataFrame:
    return classify_fares(lines).filter("not loaded").withColumn("reason", F.lit(SHORT_ROW))


# For each table of raw lines: its id column and the rule that finds rejected lines.
RULES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "event_lines": ("seq", _bad_values),
    "reading_lines": ("seq", _bad_values),
    "number_lines": ("seq", _bad_numbers),
    "activity_lines": ("line_id", lambda lines: parse_activity(lines).filter("not accepted")),
    "ride_lines": ("line_id", lambda lines: classify_rides(lines).filter(F.col("status") == REJECTED)),
    "fare_lines": ("line_id", _short_fares),
}


def set_aside(lines: DataFrame, source: str) -> DataFrame:
    """(source, line_id, line, reason) of the lines that the load of ``source``
    rejects; what it accepts and these rows add up to ``lines``.

    A projection and a filter, so it also runs on a feed of lines.
    """
    line_id, rejects = RULES[source]
    return rejects(lines.select(line_id, "line")).select(F.lit(source).alias("source"), F.col(line_id).alias("line_id"),
                                                         "line", "reason")
