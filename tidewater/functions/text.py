"""Word splitting.

Word characters are ASCII letters, ASCII digits and underscore; every other
character, non-ASCII letters included, separates words.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SEPARATOR_RUN = "[^A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_words(text: Column | str) -> Column:
    """Array of lower-cased words of a line; empty pieces dropped."""
    parts = F.split(F.lower(_col(text)), SEPARATOR_RUN, -1)
    return F.filter(parts, lambda w: w != F.lit(""))


def split_words(text: Column | str) -> Column:
    """The raw split of a line at separator runs, before any clean-up."""
    return F.split(_col(text), SEPARATOR_RUN, -1)


def keep_case_words(text: Column | str, parts: Column | None = None) -> Column:
    """Array of words as a plain regex split would give them, without case folding.

    A leading separator yields an empty first word, trailing separators yield
    nothing, an empty line yields one empty word and a line made only of
    separators yields no word.  A split on separator runs leaves at most one
    empty piece at the end, which is dropped; what remains of a separator-only
    line is then a single empty piece, which is dropped too.  ``parts`` may
    pass in ``split_words(text)`` computed once beforehand.
    """
    t = _col(text)
    parts = parts if parts is not None else split_words(t)
    trimmed = F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    only_empty = (F.size(trimmed) == 1) & (F.element_at(trimmed, 1) == F.lit(""))
    return (F.when(t == F.lit(""), F.array(F.lit("")))
            .when(only_empty, F.array().cast("array<string>"))
            .otherwise(trimmed))
