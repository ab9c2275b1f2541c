"""Word splitting, counting and routing over lines of text.

Words are tokenized on the executors with column expressions (``split`` and
``posexplode``); counts are grouped aggregates that combine partially before
the shuffle, so very frequent words cost no more than rare ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.functions.parsing import with_computed_once
from tidewater.functions.text import keep_case_words, lower_words, split_words
from tidewater.functions.timefmt import floor_micros, format_text
from tidewater.operators.ordering import DEFAULT_ROWS_PER_BLOCK, running_aggregate

SHORT, LONG = "short", "long"


def _explode(df: DataFrame, words, keep: list[str]) -> DataFrame:
    return (df.select(*keep, F.posexplode(words).alias("_tw_p", "word"))
              .withColumn("pos", (F.col("_tw_p") + 1).cast("int"))
              .withColumn("frequency", F.lit(1).cast("bigint"))
              .drop("_tw_p"))


def tokenize(df: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per lower-cased word: ``keep`` columns, pos (1-based), word, frequency = 1."""
    return _explode(df, lower_words(text), keep or ["line_id"])


def tokenize_keep_case(df: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Words without case folding, keeping the leading empty word of a line
    that starts with a separator."""
    d = with_computed_once(df, "_tw_parts", split_words(text))
    return _explode(d, keep_case_words(text, F.col("_tw_parts")), keep or ["line_id"])


def word_frequency_sql(spark: SparkSession, words: DataFrame, view: str = "words") -> DataFrame:
    """Case-sensitive word frequencies as a grouped sum over a named table that SQL can query."""
    words.createOrReplaceTempView(view)
    return spark.sql(f"SELECT word, CAST(SUM(frequency) AS BIGINT) AS frequency FROM {view} GROUP BY word")


def word_frequency(words: DataFrame) -> DataFrame:
    """Occurrences per word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


def route_by_length(words: DataFrame, pivot: int = 5) -> DataFrame:
    """Add ``route``: 'short' below ``pivot`` characters, 'long' above;
    words of exactly ``pivot`` characters are left out."""
    n = F.length("word")
    return (words.filter(n != pivot)
                 .withColumn("route", F.when(n < pivot, F.lit(SHORT)).otherwise(F.lit(LONG))))


def clock_windows(lines: DataFrame, clock: str, size_us: int, order: str = "line_id",
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``window``, the start in microseconds of the window of the clock in
    which each line is counted.

    The clock is the latest time seen so far, so windows follow the lines'
    order also where a line's own time lies behind.
    """
    d = running_aggregate(lines, F.unix_micros(clock), "max", [order], out="_tw_clock", rows_per_block=rows_per_block)
    return d.withColumn("window", floor_micros(F.col("_tw_clock"), size_us)).drop("_tw_clock")


def running_word_counts(words: DataFrame, order: list[str], clock: str,
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``running_count`` (occurrences of the word so far in ``order``) and
    ``first_seen`` (the clock of the word's first occurrence).

    Words are counted for each ``window`` first.  A running total over this much
    smaller table says what the windows before hold, and occurrences are only
    numbered within their word and window.
    """
    first = F.min(F.struct(*order, clock)).alias("_tw_first")
    counts = words.groupBy("word", "window").agg(F.count(F.lit(1)).alias("_tw_n"), first)
    # One look at the counts mostly tells that no word needs to be cut into blocks.
    large = counts.groupBy("word").agg(F.count(F.lit(1)).alias("windows"), F.max("_tw_n").alias("most"))
    no_blocks = (0, None) if large.filter(F.greatest("windows", "most") > rows_per_block).isEmpty() else None
    totals = running_aggregate(counts, "_tw_n", "sum", ["window"], ["word"], inclusive=False, out="_tw_before",
                               rows_per_block=rows_per_block, hot_keys=no_blocks)
    totals = running_aggregate(totals, "_tw_first", "min", ["window"], ["word"], out="_tw_start",
                               rows_per_block=rows_per_block, hot_keys=no_blocks)
    numbered = running_aggregate(words, F.lit(1).cast("bigint"), "sum", order, ["word", "window"], out="_tw_place",
                                 rows_per_block=rows_per_block, hot_keys=no_blocks)
    return (numbered.join(totals.select("word", "window", "_tw_before", "_tw_start"), ["word", "window"])
                    .withColumn("running_count", F.col("_tw_place") + F.coalesce("_tw_before", F.lit(0)))
                    .withColumn("first_seen", F.col(f"_tw_start.{clock}")).drop("_tw_place", "_tw_before", "_tw_start"))


def stamped_lines(words: DataFrame, clock: str) -> DataFrame:
    """Add ``stamp`` (the clock as text) and ``line``: '(out: <stamp>,
    out4:<emit time>,<word>,1)', where the emit time is when the row is written."""
    emitted = format_text(F.current_timestamp())
    stamp = format_text(clock)
    return (words.withColumn("stamp", stamp)
                 .withColumn("line", F.concat(F.lit("(out: "), F.col("stamp"), F.lit(", out4:"), emitted,
                                              F.lit(","), F.col("word"), F.lit(",1)"))))


def top_words(frequencies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ranked 1.. by count then word.  Spark
    keeps a top-k per task and merges them, so no full sort happens."""
    top = frequencies.orderBy(F.col("frequency").desc(), F.col("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("frequency").desc(), F.col("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "frequency")


def search_index(lines: DataFrame) -> DataFrame:
    """(word, file_name, occurrences, lines, first_line_no, weight) for every word
    of each file.

    The weight grows with a word's occurrences in the file and falls with the
    share of files that contain it; a word of all files weighs nothing.  Files
    per word are counted on the index itself, not on the text.
    """
    entries = (tokenize(lines, keep=["line_id", "file_name", "line_no"]).groupBy("word", "file_name")
               .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("line_id").alias("lines"),
                    F.min("line_no").alias("first_line_no")))
    files = lines.agg(F.count_distinct("file_name")).first()[0]
    spread = entries.groupBy("word").agg(F.count(F.lit(1)).alias("_tw_files"))
    weight = F.col("occurrences") * F.ln(F.lit(files) / F.col("_tw_files"))
    return entries.join(spread, "word").withColumn("weight", weight).drop("_tw_files")
