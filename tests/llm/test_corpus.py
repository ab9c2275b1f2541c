"""Operators that compare the rows of a whole table, against brute force.

All texts and vectors here are made up for the tests.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm import hamming, neardup, paragraphs, suffixes

DOCS = "doc_id long, text string, node string, id string, n string"


def docs(spark, texts):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], DOCS).repartition(3)


def near_copies(words, seed=1):
    """Groups of texts that differ in a few words."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "One", "one", "two words", "Two  WORDS"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_components_equal_a_comparison_of_all_pairs(spark, size):
    texts = near_copies([f"v{i}" for i in range(200)])
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = neardup.group_near_duplicates(docs(spark, texts), words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_with_null_and_shared_ids(spark):
    base = [f"w{k}" for k in range(60)]
    near = " ".join([*base[:-1], "other"])
    rows = [(None, " ".join(base)), (4, near), (4, "a text of its own"), (None, "only this"), (7, None), (None, None)]
    found = neardup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), words=2).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found), key=str) == sorted([
        (None, 59, 4, False), (4, 59, 4, True), (4, 4, 4, True), (None, 1, None, True), (7, 0, 7, True), (None, 0, None, True)], key=str)
    assert neardup.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_texts_that_may_be_similar_are_read_again(spark, monkeypatch):
    texts = [" ".join(f"t{i}w{k}" for k in range(60)) for i in range(50)]
    texts += [f"{texts[7]} other", texts[7].upper(), None, ""]
    read, cut = spark.sparkContext.accumulator(0), neardup.shingle_sets

    def counted(batch, words):
        read.add(len(batch))
        return cut(batch, words)

    monkeypatch.setattr(neardup, "shingle_sets", counted)
    found = neardup.group_near_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found if not r.kept} == {50: 7, 51: 7}
    assert 2 <= read.value <= 6


def test_texts_around_a_common_passage_are_not_linked(spark):
    """They are about 60 % similar to each other; two of them have a near copy."""
    rng = random.Random(23)
    words = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    passage = words(1200)
    long = [[*words(300), *passage] for _ in range(40)]
    short = [[*words(30), *passage[:90]] for _ in range(300)]
    texts = [*long, *short, [*long[3][:-1], "x"], [*short[5][:-1], "x"]]
    found = neardup.group_near_duplicates(docs(spark, [" ".join(t) for t in texts]), words=2).collect()
    assert {r.doc_id: r.component_id for r in found if not r.kept} == {340: 3, 341: 45}


def test_repeated_strings_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["".join(rng.choice("ab cdé") for _ in range(rng.randint(50, 300))) for _ in range(8)]
    texts = [None, "", "a" * 450, "b" * 100, "b" * 99, "ab" * 150, *("".join(
        rng.choice(parts)[rng.randint(0, 40):] for _ in range(rng.randint(0, 4))) for _ in range(60))]
    raw = [(t or "").encode() for t in texts]
    size = 100
    count = Counter(t[k:k + size] for t in raw for k in range(len(t) - size + 1))
    for row in suffixes.remove_repeats(docs(spark, texts), length=size).collect():
        text = raw[row.doc_id]
        gone = {b for k in range(len(text) - size + 1) if count[text[k:k + size]] > 1 for b in range(k, k + size)}
        assert bytes(row.kept) == bytes(c for b, c in enumerate(text) if b not in gone)
        assert {b for s in row.spans for b in range(s.start, s.end)} == gone and row.n_bytes == len(text)


def test_a_passage_in_very_many_texts_is_not_compared_in_one_group(spark, monkeypatch):
    rng = random.Random(17)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage, groups = letters(400), []
    compared = suffixes._compared_in_groups
    monkeypatch.setattr(suffixes, "_compared_in_groups", lambda blocks, length: groups.append(blocks) or compared(blocks, length))
    texts = [f"{letters(150)}{passage}{letters(150)}" for _ in range(suffixes.GROUP_BLOCKS + 100)]
    for row in suffixes.remove_repeats(docs(spark, texts)).collect():
        (span,) = row.spans
        # The text around may begin or end with the same few letters as another.
        assert 130 <= span.start <= 150 and 550 <= span.end <= 570
    sizes = [r["count"] for blocks in groups for r in blocks.groupBy("anchor").count().collect()]
    assert groups and max(sizes, default=0) <= suffixes.GROUP_BLOCKS


def test_the_rows_of_a_very_common_string_are_split_over_tasks(spark):
    session = spark.newSession()
    for name, value in {"autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "4k",
                        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k"}.items():
        session.conf.set(f"spark.sql.{name}", value)
    text = F.when(F.col("id") % 10 > 0, F.lpad(F.lit("common"), 200, "x")).otherwise(F.lpad(F.col("id").cast("string"), 200, "y"))
    blocks = session.range(0, 20_000, 1, 8).select(F.lit(1).cast("long").alias("anchor"), F.col("id").alias("doc"),
                                                   F.lit(0).cast("long").alias("first"), text.cast("binary").alias("text"))
    found = suffixes._counted_one_by_one(blocks, 200)
    assert {tuple(row) for row in found.collect()} == {(i, 0, 1) for i in range(20_000) if i % 10}
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_paragraphs_are_found_inside_other_text(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    passage = words(80)
    texts = [f"{words(60)} {passage} {words(40)}", words(150), f"{words(30)}\n{passage}", None, "", words(90)]
    found = paragraphs.find_repeated_paragraphs(docs(spark, texts)).collect()
    assert {r.doc_id for r in found} == {0, 2}
    assert {r.doc_id for r in found if r.removed} == {2}
    assert all(texts[r.doc_id].encode()[r.start:r.end].decode() in passage for r in found)


def test_repeated_lines_are_found_whole_in_any_surroundings(spark):
    rng = random.Random(11)
    words = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    lines = [words(n) for n in (5, 6, 8, 11, 12, 14, 17, 22, 30, 60, 200) for _ in range(5)]
    texts = ["\n".join(f"{words(9)}\n{line}" for line in rng.sample(lines, len(lines))) for _ in range(2)]
    found = paragraphs.find_repeated_paragraphs(docs(spark, texts)).collect()
    for doc in range(2):
        ranges = [(texts[doc][r.start:r.end], r.component_id, r.removed) for r in found if r.doc_id == doc]
        assert sorted(ranges) == sorted((line, 0, doc == 1) for line in lines)


def test_a_passage_stays_once_if_lines_around_it_are_removed(spark):
    rng = random.Random(13)
    words = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    line, passage = words(600), words(60)
    texts = [line, f"{line} {passage}", f"{words(50)} {passage} {words(50)}", f"{words(50)} {passage} {words(50)}"]
    found = paragraphs.find_repeated_paragraphs(docs(spark, texts)).collect()
    left = []
    for doc, text in enumerate(texts):
        gone = {b for r in found if r.doc_id == doc and r.removed for b in range(r.start, r.end)}
        left += "".join(" " if b in gone else c for b, c in enumerate(text)).split()
    assert set(left) >= set(f"{line} {passage}".split())
    assert {r.doc_id for r in found if r.removed} == {1, 3}


def test_nearest_codes_equal_a_full_scan(spark):
    rng = random.Random(7)
    vectors = [(i, [rng.choice((-1.0, 1.0)) for _ in range(40)], "x") for i in range(150)]
    vectors += [(i, vectors[0][1], "x") for i in range(150, 170)] + [(170, None, "x"), (171, [1.0, None], "x"), vectors[3]]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, code string").repartition(3)
    bits = {i: [v is not None and v > 0 for v in vector] + [False] * (40 - len(vector)) for i, vector, _ in vectors if vector}
    found = hamming.top_k(table, table.filter("vec_id % 20 = 0"), k=5).collect()
    for query in range(0, 170, 20):
        near = sorted((sum(a != b for a, b in zip(bits[query], other)), i) for i, other in bits.items() if i != query)[:5]
        assert [(r.distance, r.neighbor_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == near
    assert hamming.top_k(table.limit(0), table.limit(0)).count() == 0
