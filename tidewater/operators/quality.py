"""Data-quality operators: required values, cleaned text, exact distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

REPORT, REJECT, FAIL = "report", "reject", "fail"


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c).cast("string") == F.lit(""))


def require_present(df: DataFrame, cols: Sequence[str], on_error: str = REPORT) -> DataFrame:
    """Rows that lack a required value (null or empty).

    ``report`` adds ``missing_<col>`` flags and keeps every row; ``reject``
    keeps only complete rows; ``fail`` raises an error on the first
    incomplete row when the result is computed.
    """
    if on_error == REPORT:
        return df.select("*", *[_missing(c).alias(f"missing_{c}") for c in cols])
    any_missing = F.lit(False)
    for c in cols:
        any_missing = any_missing | _missing(c)
    if on_error == REJECT:
        return df.filter(~any_missing)
    if on_error == FAIL:
        # raise_error has type null; the filter keeps every row it lets through.
        check = F.when(any_missing, F.raise_error(F.lit(f"required value missing in {', '.join(cols)}")))
        return df.filter(check.isNull())
    raise ValueError(f"on_error must be {REPORT}, {REJECT} or {FAIL}")


def clean_text(df: DataFrame, col: str, default: str, upper: bool = False, max_length: int | None = None) -> DataFrame:
    """Report ``present`` (not null, not empty) and ``length`` (0 when missing)
    of a nullable text column, and ``cleaned``: the text (upper-cased with
    ``upper``, never trimmed) when present and no longer than ``max_length``,
    else ``default``."""
    c = F.col(col)
    present = c.isNotNull() & (c != F.lit(""))
    keep = present if max_length is None else present & (F.length(c) <= max_length)
    value = F.upper(c) if upper else c
    return (df.withColumn("present", present)
              .withColumn("length", F.coalesce(F.length(c), F.lit(0)))
              .withColumn("cleaned", F.when(keep, value).otherwise(F.lit(default))))


def count_distinct(df: DataFrame, col: str) -> DataFrame:
    """Exact number of distinct values of ``col``, null counting as one value.
    The distinct step combines partially before its shuffle."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
