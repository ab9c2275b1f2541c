"""Jobs over lines of text files (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.timefmt import format_text, parse_interval
from tidewater.operators import words as w
from tidewater.operators.eventtime import with_window
from tidewater.session import use_utc
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "text_lines").select("line_id", "received_at", "line")


def tokenize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased words of every line, one row per occurrence."""
    return w.tokenize(_lines(spark, base_dir)).select("line_id", "pos", "word", "frequency")


def tokenize_words_keep_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every line without case folding, as a plain regex split gives them."""
    return w.tokenize_keep_case(_lines(spark, base_dir)).select("line_id", "pos", "word", "frequency")


def word_frequency_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive word frequencies, grouped in SQL over a named word table."""
    return w.word_frequency_sql(spark, tokenize_words_keep_case(spark, base_dir), "tidewater_words")


def word_frequency_case_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word frequencies over all text."""
    return w.word_frequency(tokenize_words(spark, base_dir))


def route_words_by_length(spark: SparkSession, base_dir: str, pivot: int = 5) -> DataFrame:
    """Each word occurrence routed 'short' or 'long'; words of exactly ``pivot`` characters go nowhere."""
    return w.route_by_length(tokenize_words(spark, base_dir), pivot).select("line_id", "pos", "word", "route")


def short_word_running_counts(spark: SparkSession, base_dir: str, pivot: int = 5, size: str = "3 seconds") -> DataFrame:
    """For each occurrence of a word shorter than ``pivot``, the word's running
    count so far, counted by windows of arrival time."""
    lines = w.clock_windows(_lines(spark, base_dir), "received_at", parse_interval(size))
    words = w.tokenize(lines, keep=["line_id", "received_at", "window"])
    short = words.filter(F.length("word") < pivot)
    d = w.running_word_counts(short, ["line_id", "pos"], "received_at")
    return d.select("line_id", "pos", "word", "running_count",
                    F.concat(F.lit("out: "), format_text("first_seen")).alias("stamp"))


def file_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each word, the files that contain it and how strongly it marks them."""
    return w.search_index(read_table(spark, base_dir, "text_lines").select("line_id", "file_name", "line_no", "line")).select(
        "word", "file_name", "occurrences", "lines", "first_line_no", "weight")


def long_word_feed(spark: SparkSession, base_dir: str, pivot: int = 5) -> DataFrame:
    """Each occurrence of a word longer than ``pivot`` as a stamped text line."""
    words = w.tokenize(_lines(spark, base_dir), keep=["line_id", "received_at"])
    long_ = words.filter(F.length("word") > pivot)
    return w.stamped_lines(long_, "received_at").select("line_id", "pos", "word", "stamp", "line")


def windowed_word_counts(spark: SparkSession, base_dir: str, size: str = "3 seconds") -> DataFrame:
    """Per-word counts in each window of arrival time."""
    words = w.tokenize(_lines(spark, base_dir), keep=["line_id", "received_at"])
    tagged = with_window(words, "received_at", parse_interval(size))
    return (tagged.groupBy("window_start", "window_end", "word")
                  .agg(F.count(F.lit(1)).alias("frequency")))


def approx_distinct_words(spark: SparkSession, base_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct lower-cased words (HLL sketch) and exact total occurrences."""
    return tokenize_words(spark, base_dir).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).alias("approx_distinct"),
        F.count(F.lit(1)).alias("total_words"))


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased words with their counts."""
    return w.top_words(word_frequency_case_folded(spark, base_dir), k)
