"""Strict parsing of delimited text into typed columns.

Everything here is a Spark column expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# An optional sign, then ASCII digits only: no blanks, decimals, exponents
# or non-ASCII digits.  Range is checked separately by the 64-bit cast.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# ASCII digits only, no sign.
PLAIN_DIGITS = r"^[0-9]+\z"
# Money with at most two decimals: an optional '-', digits, optional '.d' or '.dd'.
MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# An optional '-', digits, optionally '.' and digits.
DECIMAL = r"^(-?)([0-9]+)(\.([0-9]+))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _escape(sep: str) -> str:
    return "\\t" if sep == "\t" else "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` on the single-character separator ``sep`` after dropping
    trailing empty fields, the way Java's ``String.split`` does.

    An empty line gives one empty field; a line made only of separators gives
    one empty field as well, which no caller accepts as a record.  Trailing
    separators are removed with a trim, not a regular expression, which
    would be retried at every position of a long line.
    """
    stripped = F.rtrim(_col(line), F.lit(sep))
    return F.split(stripped, _escape(sep), -1)


def split_all_fields(line: Column | str, sep: str) -> Column:
    """Split on ``sep`` keeping every field, trailing empty ones included."""
    return F.split(_col(line), _escape(sep), -1)


def field(parts: Column, position: int) -> Column:
    """1-based field of a split array, null when absent (never an error)."""
    return F.get(parts, position - 1)


def strict_long(text: Column | str) -> Column:
    """Signed 64-bit integer from text, or null unless the text is an optional
    sign and ASCII digits that fit in 64 bits (leading zeros allowed)."""
    t = _col(text)
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("bigint"))


def digits_long(text: Column | str) -> Column:
    """64-bit integer from plain ASCII digits (no sign), else null."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DIGITS), t.try_cast("bigint"))


def money(text: Column | str) -> Column:
    """decimal(18,2) from text such as '12.5' or '-7.00'; null for anything
    else ('1e3', ' 7.00', 'n/a', empty)."""
    t = _col(text)
    return F.when(t.rlike(MONEY), t.try_cast("decimal(18,2)"))


def floored_hundredths(text: Column | str, most: int) -> Column:
    """floor(100 * x) of a plain decimal such as '-73.981' within ``-most`` and
    ``most``, whatever its number of digits; null for anything else."""
    t = _col(text)
    whole = F.regexp_extract(t, DECIMAL, 2).try_cast("bigint")
    digits = F.regexp_extract(t, DECIMAL, 4)
    below = F.rpad(F.substring(digits, 1, 2), 2, "0").cast("int")
    beyond = F.substring(digits, 3, 1 << 30).rlike("[1-9]")
    size = whole * 100 + below
    inside = t.rlike(DECIMAL) & (whole <= most) & ((size < 100 * most) | ((size == 100 * most) & ~beyond))
    return F.when(inside, F.when(F.startswith(t, F.lit("-")), -size - beyond.cast("int")).otherwise(size)).cast("int")


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    Filters on a derived column are normally pushed below the projection that
    defines it, with the definition copied into every reference, so a split
    used by several conditions is recomputed for each.  A one-element
    ``inline`` is a generator that filters cannot cross, so the value is
    computed once and read by all later conditions and columns.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
