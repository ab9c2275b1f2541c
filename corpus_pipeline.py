"""Prepares a document table for language-model training, stage by stage.

``run`` applies the stages in order.  Each stage reads what the one before has
written; all but the last return the columns of the document table.  Every row
is judged by itself: it travels as one value, so null and repeated ids and
columns of any other name do not matter.  Empty tables stay empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm import benchmarks, bytepairs, language, neardup, personal
from tidewater.session import checkpoint_root
from tidewater.sources.tables import read_table

# Texts whose best language answers more weakly are in none of the languages.
# Texts in other scripts score about 0.04, the shortest labelled ones 0.19 and more.
MIN_LANGUAGE_SCORE = 0.1
# Documents of whose words a larger share stands in benchmark items are dropped.
MAX_BENCHMARK_SHARE = 0.5


def with_whole_rows(docs: DataFrame) -> DataFrame:
    """(row, text): ``row`` has all columns and serves operators as an id."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def with_new_text(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of ``docs`` from (row, text), with the new texts and their lengths."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    new = {"text": F.col("text"), "n_chars": length}
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones have, and those without letters."""
    found = language.identify(with_whole_rows(docs), language.train(docs), id_col="row")
    return found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Rows are told apart by a hash of all their columns.  Of equal rows one
    stays.  Texts without words are no copies of each other and all stay.
    """
    rows = docs.select(F.xxhash64(*docs.columns).alias("key"), F.struct(*docs.columns).alias("row"))
    worded = rows.filter(has_words(F.col("row.text")))
    groups = neardup.group_near_duplicates(worded.select("key", "row.text"), id_col="key").select("key", "component_id").distinct()
    ids = worded.select("key", F.col("row.doc_id").alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first")
    kept = groups.join(ids, "key").groupBy("component_id").agg(first).select("first.key")
    copies = worded.join(kept, "key", "left_semi").groupBy("key").agg(F.any_value("row").alias("row"))
    return copies.select("row.*").unionByName(rows.filter(~has_words(F.col("row.text"))).select("row.*"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts, and drop documents that
    consist mostly of them."""
    items = read_table(spark, tables_dir, "benchmark")
    clean = benchmarks.remove_passages(with_whole_rows(docs), items, max_coverage=MAX_BENCHMARK_SHARE, id_col="row")
    return with_new_text(docs, clean)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return with_new_text(docs, personal.redact(with_whole_rows(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers."""
    encoded = bytepairs.encode_documents(docs, bytepairs.default_tokenizer())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``.

    Each stage's result is written as Parquet to a new folder below the
    session's shared checkpoint folder.
    """
    root = checkpoint_root(spark)
    if root is None:
        raise ValueError("the pipeline needs spark.checkpoint.dir, a folder that all executors share")
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
