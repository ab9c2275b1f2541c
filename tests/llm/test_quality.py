"""The quality classifier on made-up texts, some of them deliberately corrupted."""

import random

import numpy as np
import pytest

from tidewater.llm import quality

DOCS = "doc_id long, text string, label string, score string, _stats string"


def texts(count, seed):
    """(text, quality): prose, or prose turned into symbol noise, capitals or repetition."""
    rng, made = random.Random(seed), []
    words = ["river", "stone", "walks", "under", "a", "the", "quiet", "green", "and", "house", "of", "light"]
    for _ in range(count):
        prose = [rng.choice(words) + rng.choice(["", "", "", "", ",", "."]) for _ in range(rng.randint(20, 200))]
        spoiled = rng.choice([None, None, "symbols", "capitals", "repeats"])
        if spoiled == "symbols":
            prose = [w + "#$%" for w in prose]
        elif spoiled == "capitals":
            prose = [w.upper() + "!!" for w in prose]
        elif spoiled == "repeats":
            prose = prose[:1] * len(prose)
        made.append((" ".join(prose), int(spoiled is None)))
    return made


def tables(spark, made, first=0):
    docs = [(first + i, text, None, "x", "y") for i, (text, _) in enumerate(made)]
    labels = [(first + i, good) for i, (_, good) in enumerate(made)]
    return spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_texts_are_told_apart(spark):
    docs, labels = tables(spark, texts(600, 1))
    odd = spark.createDataFrame([(None, 1), (3, None), (9999, 0)], labels.schema)
    model = quality.train(docs, labels.unionByName(odd))
    assert 0 < len(model.weights) < 60
    unseen = texts(300, 2)
    scores = {r.doc_id: r.score for r in quality.score(tables(spark, unseen)[0], model).collect()}
    right = [(scores[i] >= 0.7) == bool(good) for i, (_, good) in enumerate(unseen)]
    assert np.mean(right) > 0.97


def test_odd_texts_get_scores(spark):
    model = quality.train(*tables(spark, texts(200, 3)))
    odd = [None, "", " \n ", "x", "x", "word " * 300_000, "數據"]
    rows = quality.score(tables(spark, [(t, 0) for t in odd])[0], model).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[3] == scores[4]


@pytest.mark.parametrize("labels, share", [([], 0.5), ([1, 1, 1], 0.8), ([0, 0, 0], 0.2)])
def test_one_label_alone_gives_its_smoothed_share(spark, labels, share):
    docs, _ = tables(spark, [("some text", 0)] * 4)
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    scores = {round(r.score, 6) for r in quality.score(docs, quality.train(docs, known)).collect()}
    assert scores == {share}


def test_lasso_keeps_what_decides():
    rng = np.random.default_rng(0)
    rules = rng.integers(0, 2, (2000, 12)).astype(float)
    good = (rng.random(2000) < np.where(rules[:, 4] > 0, 0.95, 0.05)).astype(float)
    bias, weights = quality.lasso_logistic(rules, good, 0.02)
    assert np.flatnonzero(weights).tolist() == [4] and weights[4] > 1 and bias < 0
