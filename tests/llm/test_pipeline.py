"""The stages of the corpus pipeline on rows with null and repeated ids.

All texts are made up for the tests.
"""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, copy int, n_shingles string, key string"


def table(spark, rows):
    """Documents with extra columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "r", 1, None, "k") for i, t in rows], DOCS).repartition(3)


def left(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_stages_judge_every_row_by_itself(spark, scratch_dir):
    rng = random.Random(19)
    words = lambda n: " ".join(rng.choice(("river", "stone", "cloud", "amber", "violet")) + str(rng.randrange(10 ** 4)) for _ in range(n))
    item, one, two, three = (words(40) for _ in range(4))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    letters = [(None, one), (1, two), (1, "123 456"), (None, None)]
    assert left(corpus_pipeline.keep_known_languages(spark, table(spark, letters), scratch_dir)) == sorted([(None, one), (1, two)], key=str)

    copies = [(None, one), (7, one), (7, one), (7, two), (3, two), (None, three), (5, None), (5, None)]
    assert left(corpus_pipeline.drop_near_duplicates(spark, table(spark, copies), scratch_dir)) == sorted(
        [(7, one), (3, two), (None, three), (5, None), (5, None)], key=str)

    leaks = [(None, one), (2, two), (2, item), (3, f"{three} {three} {item}"), (4, None)]
    clean = corpus_pipeline.cut_benchmark_passages(spark, table(spark, leaks), scratch_dir)
    assert [(i, (t or "").strip()) for i, t in left(clean)] == sorted([(None, one), (2, two), (3, f"{three} {three}"), (4, "")], key=str)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in clean.collect())

    # A made-up address.
    private = corpus_pipeline.redact_personal_data(spark, table(spark, [(1, f"{one} a.b@example.org"), (1, None)]), scratch_dir)
    assert left(private) == sorted([(1, f"{one} <email>"), (1, None)], key=str)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, table(spark, letters).limit(0), scratch_dir)
        assert found.count() == 0
        assert name == "tokens" or found.columns == table(spark, letters).columns


def test_texts_in_no_labelled_language_go(spark, scratch_dir):
    rng = random.Random(29)
    words = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(50))
    rows = [(i, words("abcdefghijklmnop")) for i in range(40)]
    other = spark.createDataFrame([(99, words("\u0430\u0431\u0432\u0433\u0434\u0435"), None, "web", 1, "r", 1, None, "k")], DOCS)
    found = corpus_pipeline.keep_known_languages(spark, table(spark, rows).unionByName(other), scratch_dir)
    assert left(found) == sorted(rows, key=str)
