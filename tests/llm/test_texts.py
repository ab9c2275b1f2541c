"""Operators that treat each text by itself, against libraries and brute force.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tidewater.llm import benchmarks, bytepairs, hostrank, language, personal, piececounts

DOCS = "doc_id long, text string, n_tokens string, id string, score string"


def docs(spark, texts):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], DOCS).repartition(3)


def odd_texts(alphabet, count=300, size=40, seed=1):
    rng = random.Random(seed)
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, size))) for _ in range(count)]
    return [None, "", " ", "\n", *made, made[0], made[0]]


def test_encoding_equals_the_tokenizers_library(spark):
    texts = odd_texts([*"ab c\n\t  'sl.1é中 　\x1c\x85", "<|endoftext|>", "the ", " tion"])
    texts.append("word " * 20_000)
    path = bytepairs.default_tokenizer()
    library = Tokenizer.from_file(path)
    encoded = bytepairs.encode_documents(docs(spark, texts), path)
    rows = {r.doc_id: r for r in bytepairs.decode_documents(encoded, path).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(rows[i].token_ids), "<u4").tolist() == ids
        assert rows[i].text == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_piece_counts_equal_a_unigram_model(spark):
    scores = {"a": -1.0, "b": -1.0, "ab": -2.0, "aba": -2.5, "▁": -1.0, "▁a": -2.0, "ba": -2.0, "bab": -3.0}
    vocabulary = piececounts.PieceVocabulary(scores)
    library = Tokenizer(Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    counter = piececounts.PieceCounter(vocabulary)
    counter.unknown = min(0.0, *scores.values()) - piececounts.UNKNOWN_PENALTY
    texts = odd_texts("aabb xé", size=25)
    for text in filter(None, texts):
        spelled = "▁" + text.replace(" ", "▁")
        words = counter.word.findall(spelled)
        assert "".join(words) == spelled
        assert [counter.best_path(w) for w in words] == [len(library.encode(w, add_special_tokens=False).ids) for w in words]
    rows = {r.doc_id: r.n_tokens for r in piececounts.count_pieces(docs(spark, texts), vocabulary).collect()}
    assert rows[0] == rows[1] == 0 and len(rows) == len(texts)


def test_language_of_texts_that_were_not_learned(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    table = spark.read.parquet(path).select("doc_id", "text", "lang")
    model = language.train(table.filter("doc_id % 4 <> 2"))
    rows = language.identify(table.filter("doc_id % 4 = 2"), model).join(table, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_is_learned_in_little_memory_of_the_calling_process(spark):
    """Long texts stay in their tasks, and the sample is never unpacked as a whole."""
    rng = random.Random(31)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 8)))
    texts = [" ".join(word(("abcdefg", "gklmnop")[k % 2]) for _ in range(20)) * 200 for k in range(800)]
    table = docs(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'x', 'y') as lang").localCheckpoint()
    tracemalloc.start()
    model = language.train(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert all(r.lang_pred == "xy"[r.doc_id % 2] for r in language.identify(table, model).collect())


def test_language_without_letters_or_labels(spark):
    table = docs(spark, [None, "", "12 !?", "uno dos tres", "one two three", "a"])
    nothing = language.train(table.selectExpr("doc_id", "text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language.identify(table, nothing).collect()} == {"und"}
    model = language.train(table.filter("doc_id > 2").selectExpr("doc_id", "text", "if(doc_id = 3, 'es', 'en') as lang"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(table, model).collect()}
    assert [found[i] for i in range(3)] == [("und", 0.0)] * 3
    assert found[3][0] == "es" and found[4][0] == "en" and found[5][0] != "und"
    assert language.identify(table.limit(0), model).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_search(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append(f"{kind}:{match.start()}:{match.end()}")
    return ",".join(found)


def test_certain_personal_data_equals_a_plain_search(spark):
    texts = odd_texts("a1@.+- (9😀4", 2000, 60)
    texts += ["a@b.c.d_e@f.g", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1111-5",
              "a" * 50_000 + "@", "1." * 3_000, "+1" + " " * 5_000, "a@b.c " * 300]
    found = personal.find_personal_data(docs(spark, texts)).select("doc_id", personal.span_list("base").alias("base"))
    for row in found.collect():
        assert row.base == plain_search(texts[row.doc_id])


def test_looser_matches_join_and_are_redacted(spark):
    table = docs(spark, ["call (743) 555-3824", "mail to john (at) host (dot) org", "é a@b.org, 8.8.8.8", None, "nothing"])
    clean = {r.doc_id: r.text for r in personal.redact(table).collect()}
    assert clean == {0: "call <phone>", 1: "mail to <email>", 2: "é <email>, <ip>", 3: None, 4: "nothing"}
    assert personal.redact(table).columns == table.columns


def plain_passages(text, items, window):
    words = benchmarks.words_of((text or "").encode())
    hit, names = set(), set()
    for name, item in items:
        own = benchmarks.words_of((item or "").encode())
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit.update(range(at, at + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("automaton_words", [benchmarks.AUTOMATON_WORDS, 2])
def test_benchmark_passages_equal_a_plain_search(spark, automaton_words):
    words = ["a ", "B-", "c\n", "é ", "d1. "]
    items = [*enumerate(odd_texts(words, 12, 9, seed=2)), (3, "a b"), (3, "a b")]
    texts = odd_texts(words, 150, 30, seed=3)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = benchmarks.find_passages(docs(spark, texts), table, window=4, automaton_words=automaton_words)
    for row in found.withColumn("n_hit", benchmarks.hit_words()).collect():
        assert (row.n_words, row.n_hit, row["items"]) == plain_passages(texts[row.doc_id], items, 4)


def test_passages_are_cut_or_their_documents_dropped(spark):
    item = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    passage = "One two, three four five six seven eight nine TEN"
    table = docs(spark, [f"before {passage}. After it more words " + "follow " * 20, "clean text", passage, None])
    assert {r.doc_id for r in benchmarks.remove_passages(table, item).collect()} == {1, 3}
    cut = {r.doc_id: r.text for r in benchmarks.remove_passages(table, item, max_coverage=0.5).collect()}
    assert set(cut) == {0, 1, 3} and cut[0].startswith("before . After") and cut[1] == "clean text"


def test_urls_are_judged_by_rules_and_links(spark):
    rules = [hostrank.UrlRule("com/", "allow"), hostrank.UrlRule("a.com/x/", "block"), hostrank.UrlRule("bad.org/", "block")]
    link = '<a href="http://{}/">'.format
    pages = [(1, "http://WWW.A.com/x/1?q=/y/", ""), (2, "https://b.com/#top", link("good.net")), (3, "http://bad.org/", link("b.com")),
             (4, "http://farm.net/1", link("bad.org")), (5, "http://good.net/x", ""), (6, None, None), (7, "no url", "x"), (8, "http://b.com", None)]
    found = {r.page_id: tuple(r)[1:5] for r in hostrank.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: ("www.a.com", "/x/1", "a.com/x/", "block"), 2: ("b.com", "/", "com/", "allow"),
                     3: ("bad.org", "/", "bad.org/", "block"), 4: ("farm.net", "/1", None, "block"),
                     5: ("good.net", "/x", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                     8: ("b.com", "", None, "allow")}
