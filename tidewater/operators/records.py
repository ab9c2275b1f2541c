"""Parsing raw key/value and numeric lines into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.functions.parsing import field, split_fields, strict_long, with_computed_once

ACCEPTED, DEFAULTED, SET_ASIDE = "accepted", "defaulted", "set_aside"
DEFAULT_KEY = "default"


def classify_key_values(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key``, ``value``, ``malformed`` and ``status`` for 'key,value' lines.

    Trailing empty fields are dropped before splitting on commas.  Exactly
    two fields give (key, value) with the key unchanged; any other count gives
    ('default', 0) and ``malformed``.  A two-field line whose value is not an
    optionally signed ASCII integer within 64 bits is ``set_aside``.
    """
    df = with_computed_once(df, "_tw_parts", split_fields(line, ","))
    parts = F.col("_tw_parts")
    two = F.coalesce(F.size(parts) == 2, F.lit(False))
    parsed = strict_long(field(parts, 2))
    return (df.withColumn("malformed", ~two)
              .withColumn("key", F.when(two, field(parts, 1)).otherwise(F.lit(DEFAULT_KEY)))
              .withColumn("value", F.when(two, parsed).otherwise(F.lit(0).cast("bigint")))
              .withColumn("status", F.when(~two, F.lit(DEFAULTED))
                                     .when(parsed.isNull(), F.lit(SET_ASIDE))
                                     .otherwise(F.lit(ACCEPTED)))
              .drop("_tw_parts"))


def parse_key_values(df: DataFrame, line: str = "line") -> DataFrame:
    """Typed rows of 'key,value' lines: accepted and defaulted lines, with the
    lines whose value is not an integer left out (see ``key_value_rejects``)."""
    return classify_key_values(df, line).filter(F.col("status") != SET_ASIDE).drop("status")


def key_value_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Two-field lines whose value is not a 64-bit integer, for quarantine."""
    return classify_key_values(df, line).filter(F.col("status") == SET_ASIDE)


def parse_values(df: DataFrame, line: str = "line", key: str = "orgId") -> DataFrame:
    """Bare integer lines under one constant key; adds ``key``, ``value`` and
    ``status`` ('accepted' or 'set_aside')."""
    value = strict_long(line)
    return (df.withColumn("key", F.lit(key))
              .withColumn("value", value)
              .withColumn("status", F.when(value.isNull(), F.lit(SET_ASIDE)).otherwise(F.lit(ACCEPTED))))
