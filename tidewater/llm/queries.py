"""The training-data jobs over stored tables, each ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm import (benchmarks, bytepairs, hamming, hostrank, language, neardup, paragraphs, personal, piececounts,
                           quality, suffixes, vectorcodes)
from tidewater.sources.tables import read_table

URL_RULES = [hostrank.UrlRule("com/", "allow"), hostrank.UrlRule("example.com/en/", "block"),
             hostrank.UrlRule("www.example.com/en/", "allow"), hostrank.UrlRule("net/es/", "block"),
             hostrank.UrlRule("net/fr/", "block")]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the url rules and the link graph of hosts."""
    return hostrank.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters and unigram tokens of every document."""
    return piececounts.count_pieces(read_table(spark, tables_dir, "documents"), piececounts.default_pieces())


def encode_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = bytepairs.default_tokenizer()
    encoded = bytepairs.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    decoded = bytepairs.decode_documents(encoded, tokenizer)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def in_held_out_fold(doc_id: str) -> Column:
    """Every fourth document, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.filter(~in_held_out_fold("doc_id")))
    found = language.identify(docs, model)
    return found.select("doc_id", in_held_out_fold("doc_id").alias("held_out"), "lang_pred", "score")


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the certain spans and all spans."""
    found = personal.find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [personal.count_kind("base", kind).alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.span_list("base"), 256).alias("base_sha256"),
                        personal.span_list("spans").alias("spans"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = benchmarks.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = benchmarks.hit_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest binary codes of every twentieth vector, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return hamming.top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def group_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of word pairs are at least 80 % similar."""
    return neardup.group_near_duplicates(read_table(spark, tables_dir, "documents"), words=2)


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 200-byte strings that occur again."""
    found = suffixes.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def find_repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that occurs again, exactly or nearly, and which of them go."""
    return paragraphs.find_repeated_paragraphs(read_table(spark, tables_dir, "documents"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four code bytes for every embedding, with the error they leave."""
    coded = vectorcodes.compress(read_table(spark, tables_dir, "embeddings"))
    code = F.concat(*[F.lpad(F.lower(F.hex(F.col("codes")[part])), 2, "0") for part in range(4)])
    return coded.select("vec_id", code.alias("code"), "error", "label_error", "codebooks_sha256")


def score_document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(docs, read_table(spark, tables_dir, "labels").filter(~in_held_out_fold("doc_id")))
    return quality.score(docs, model).select("doc_id", in_held_out_fold("doc_id").alias("held_out"), "score",
                                             (F.col("score") >= threshold).cast("int").alias("predicted"))
