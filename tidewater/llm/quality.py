"""Text quality by a sparse ensemble of rules.

A small random forest on text statistics proposes rules: every path from a root
to a node is a conjunction of comparisons.  A logistic regression with lasso
penalty weighs them and drops most.  The remaining rules are compiled into one
Spark column expression, so scoring is a projection without Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.functions.parsing import with_computed_once

# Labelled texts to learn from at most.
SAMPLE = 20_000


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def _count(text: Column, characters: str) -> Column:
    """How many characters of the text are in a class such as ``\\p{L}``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def with_statistics(rows: DataFrame, text_col: str, name: str = "_stats") -> DataFrame:
    """Add a struct of statistics of the whole text; null counts as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = with_computed_once(rows, "_pieces", F.struct(
        F.filter(F.split(text, r"\s+"), lambda w: w != "").alias("words"), F.split(text, "\n").alias("lines"),
        _count(text, r"\p{L}").alias("letters"), _count(text, r"\S").alias("visible")))
    words, lines = F.col("_pieces.words"), F.col("_pieces.lines")
    letters, visible = F.col("_pieces.letters"), F.col("_pieces.visible")
    statistics = {
        "log_words": F.log1p(F.size(words).cast("double")),
        "word_length": _share(visible, F.size(words)),
        "distinct_words": _share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": _share(F.size(F.array_distinct(lines)), F.size(lines)),
        "letters": _share(letters, visible),
        "capitals": _share(_count(text, r"\p{Lu}"), letters),
        "digits": _share(_count(text, r"\p{Nd}"), visible),
        "sentence_marks": _share(_count(text, ".,;:?!"), visible),
        "exclamations": _share(_count(text, "!"), visible),
        "line_length": F.log1p(_share(visible, F.size(lines))),
    }
    return with_computed_once(rows, name, F.struct(*[c.alias(n) for n, c in statistics.items()])).drop("_pieces")


@dataclass(frozen=True, order=True)
class Rule:
    """Comparisons (statistic, '<=' or '>', bound) that must all hold."""

    terms: tuple[tuple[str, str, float], ...]

    def met(self, value_of):
        """Whether the rule holds, from a function that gives a statistic by name:
        a column expression or an array, as the statistics are."""
        parts = [value_of(name) <= bound if sign == "<=" else value_of(name) > bound
                 for name, sign, bound in self.terms]
        return reduce(and_, parts)


@dataclass(frozen=True)
class QualityModel:
    bias: float
    weights: dict[Rule, float]

    def column(self, stats: str) -> Column:
        """Probability of good quality from a column of statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.met(lambda name: F.col(f"{stats}.{name}")), weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _paths(node, names: list[str], terms: tuple = ()) -> list[Rule]:
    """Rules of all nodes below a tree's node, in the order of the tree."""
    found = [Rule(tuple(sorted(terms)))] if terms else []
    if node.subtreeDepth():
        split = node.split()
        name, bound = names[split.featureIndex()], split.threshold()
        found += _paths(node.leftChild(), names, (*terms, (name, "<=", bound)))
        found += _paths(node.rightChild(), names, (*terms, (name, ">", bound)))
    return found


def lasso_logistic(met: np.ndarray, good: np.ndarray, penalty: float, steps: int = 1000) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic regression whose weights, but not the
    bias, pay ``penalty`` for their size, by accelerated proximal gradients."""
    rows = np.column_stack((np.ones(len(met)), met)).astype(np.float64)
    pace = 4 * len(rows) / np.linalg.eigvalsh(rows.T @ rows)[-1]
    shrink = np.full(rows.shape[1], pace * penalty)
    shrink[0] = 0
    now = ahead = np.zeros(rows.shape[1])
    for step in range(steps):
        slope = rows.T @ (1 / (1 + np.exp(-(rows @ ahead))) - good) / len(rows)
        moved = ahead - pace * slope
        after = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        ahead = after + step / (step + 3) * (after - now)
        now = after
    return float(now[0]), now[1:]


def train(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample: int = SAMPLE, trees: int = 20, depth: int = 3,
          penalty: float = 0.001) -> QualityModel:
    """Learn from at most ``sample`` labelled texts, chosen by a hash of their id.

    Labels are 1 (good) or 0; rows without an id, a text or a label teach
    nothing.  When all have the same label, or there are none, the model has no
    rules and gives every text the smoothed share of good ones.
    """
    spark = texts.sparkSession
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
                    .dropna().filter("label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    rows = with_statistics(rows.join(F.broadcast(chosen), "id"), "text").select("id", "label", "_stats.*")
    names = rows.columns[2:]
    # Several texts may share an id, so the bound is applied once more.
    known = rows.orderBy("id", *names, "label").limit(sample).drop("id").toArrow()
    good = known["label"].to_numpy()
    if good.all() or not good.any():
        return QualityModel(math.log((good.sum() + 1) / ((1 - good).sum() + 1)), {})
    features = array_to_vector(F.array(*names)).alias("features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird")
    grown = forest.fit(spark.createDataFrame(known).coalesce(1).select("label", features))
    rules = sorted({rule for tree in grown.trees for rule in _paths(tree._call_java("rootNode"), names)})
    values = {name: known[name].to_numpy() for name in names}
    bias, weights = lasso_logistic(np.column_stack([rule.met(values.get) for rule in rules]), good, penalty)
    return QualityModel(bias, {rule: float(w) for rule, w in zip(rules, weights) if w})


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): the probability, from 0 to 1, that each whole text is of good quality.

    Null texts count as empty ones, which get a score by their statistics too.
    """
    return with_statistics(docs.select(id_col, text_col), text_col).select(id_col, model.column("_stats").alias("score"))
