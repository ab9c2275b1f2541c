"""Hard negatives: for an anchor and each vector that belongs to it, the best
matches of other labels that score nearly as high.

Every vector x is stored with the signs s of its randomly rotated components
(one bit each), its length along s and the length of the rest.  The product of
the signs with a query q comes from counting bits, q being rounded to a few
bit planes.  By Cauchy-Schwarz the rest adds at most ``|rest| * |q without its
share along s|``, which gives an interval that surely holds the product <x, q>.
Only pairs whose interval reaches the best matches so far are multiplied out,
in integers.

The queries are a stated part of the rows.  They are handed to all tasks in
groups of bounded size, and each task keeps only the best matches of a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidewater.llm.vectors import exact_kind, integer_vectors, matrix
from tidewater.session import checkpoint_root

# Anchors handed to the tasks at once, and pairs whose intervals are held at once.
ANCHORS = 1 << 15
PAIRS = 1 << 20
# When more than one in so many pairs of a block is left, the whole block is multiplied.
SPARSE = 16
PLANES = 6

CODED = "id long, label {label}, vector array<int>, bits binary, along double, rest double"


def rotation(length: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1 as 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def with_codes(vectors: DataFrame) -> DataFrame:
    """Add the one-bit code, the length along it and the length of the rest."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = matrix(batch.column(2), np.float64)
            turned = values @ rotation(values.shape[1])
            along = np.abs(turned).sum(1) / math.sqrt(values.shape[1])
            rest = np.sqrt(np.maximum(np.square(values).sum(1) - along * along, 0))
            words = packed((turned >= 0).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([w.tobytes() for w in words], pa.binary()), pa.array(along), pa.array(rest)],
                ["id", "label", "vector", "bits", "along", "rest"])

    return vectors.mapInArrow(encode, CODED.format(label=vectors.schema["label"].dataType.simpleString()))


@dataclass
class Queries:
    """Anchors, each with score ranges [low, high] whose best matches are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # anchors x ranges
    high: np.ndarray

    def __post_init__(self) -> None:
        length = self.vectors.shape[1]
        turned = self.vectors.astype(np.float64) @ rotation(length)
        self.norm = np.sqrt(np.square(turned).sum(1))
        self.base = turned.min(1)
        self.step = np.maximum((turned.max(1) - self.base) / ((1 << PLANES) - 1), 1e-9)
        levels = np.rint((turned - self.base[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [packed(((levels >> p) & 1).astype(np.uint8)) for p in range(PLANES)]
        rounded = self.base[:, None] + self.step[:, None] * levels
        self.total = rounded.sum(1)
        self.slack = np.abs(turned - rounded).sum(1)

    def intervals(self, part: slice, bits: np.ndarray, along: np.ndarray,
                  rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the products of coded rows with a part of the anchors, rows x anchors."""
        root = math.sqrt(self.vectors.shape[1])
        count = sum((1 << p) * np.bitwise_count(bits[:, None, w] & plane[None, part, w]).astype(np.int32)
                    for p, plane in enumerate(self.planes) for w in range(bits.shape[1]))
        ones = np.bitwise_count(bits).sum(1, dtype=np.int64)[:, None]
        signed = (2 * (self.base[part] * ones + self.step[part] * count) - self.total[part]) / root
        slack, norm = self.slack[part] / root, self.norm[part]
        surely = np.maximum(np.abs(signed) - slack, 0)
        across = np.sqrt(np.maximum(norm * norm - surely * surely, 0))
        # The last term covers the rounding of these numbers themselves.
        width = (along[:, None] * slack + rest[:, None] * across
                 + 1e-9 * (1 + (along + rest)[:, None] * norm))
        middle = along[:, None] * signed
        return middle - width, middle + width


@dataclass
class BestMatches:
    """The best ``keep`` matches of each target: higher scores, then smaller ids."""

    keep: int
    target: np.ndarray
    score: np.ndarray
    id: np.ndarray

    def add(self, target: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        target, score, ids = (np.concatenate(pair) for pair in
                              ((self.target, target), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, target))
        target = target[order]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        best = place < self.keep
        self.target, self.score, self.id = target[best], score[order][best], ids[order][best]

    def least(self, low: np.ndarray) -> np.ndarray:
        """The score that a new match of each target must reach."""
        needed = low.reshape(-1).copy()
        last = np.flatnonzero(np.diff(self.target, append=-1))
        full = last[np.diff(last, prepend=-1) == self.keep]
        needed[self.target[full]] = self.score[full]
        return needed.reshape(low.shape)


def products(vectors: np.ndarray, anchors: np.ndarray, row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of ``vectors[row]`` and ``anchors[anchor]``, pair by pair, in whole numbers."""
    kind = exact_kind(int(max(np.abs(vectors).max(), np.abs(anchors).max())), vectors.shape[1])
    if SPARSE * len(row) > len(vectors) * len(anchors):
        return (vectors.astype(kind) @ anchors.astype(kind).T)[row, anchor].astype(np.int64)
    return np.einsum("ij,ij->i", vectors[row].astype(kind), anchors[anchor].astype(kind)).astype(np.int64)


def _best(coded: DataFrame, queries: Queries, same_label: bool, keep: int) -> DataFrame:
    """(anchor, place, id, score): the best matches of each anchor in each of its
    ranges, ``place`` being the range; ``rank`` orders them."""
    shared = coded.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        ranges = q.low.shape[1]
        best = BestMatches(keep, *(np.zeros(0, np.int64) for _ in range(3)))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist())
            vectors = matrix(batch.column(2))
            bits = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(len(ids), -1)
            along, rest = batch.column(4).to_numpy(), batch.column(5).to_numpy()
            width = min(len(q.ids), 1024)
            for start in range(0, len(ids), PAIRS // width):
                rows = slice(start, start + PAIRS // width)
                for first in range(0, len(q.ids), width):
                    part = slice(first, first + width)
                    least, high = best.least(q.low)[part], q.high[part]
                    needed, most = least.min(1), high.max(1)
                    lower, upper = q.intervals(part, bits[rows], along[rows], rest[rows])
                    fits = (upper >= needed) & (lower <= most) & (ids[rows, None] != q.ids[part])
                    fits &= (labels[rows, None] == q.labels[part]) == same_label
                    row, anchor = np.nonzero(fits)
                    score = products(vectors[rows], q.vectors[part], row, anchor)
                    fits = (score >= needed[anchor]) & (score <= most[anchor])
                    row, anchor, score = row[fits], anchor[fits], score[fits]
                    for k in range(0, len(row), PAIRS // 16):
                        r, a, found = (v[k:k + PAIRS // 16] for v in (row, anchor, score))
                        hit, place = np.nonzero((found[:, None] >= least[a]) & (found[:, None] <= high[a]))
                        best.add((a[hit] + first) * ranges + place, found[hit], ids[r[hit] + start])
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.target // ranges), pa.array(best.target % ranges), pa.array(best.id), pa.array(best.score)],
            ["anchor", "place", "id", "score"])

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return (coded.mapInArrow(search, "anchor long, place long, id long, score long")
                 .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep))


def _negatives(coded: DataFrame, anchors: pa.Table, positives: int, negatives: int, percent: int) -> DataFrame:
    ids, labels = anchors["id"].to_numpy(), np.array(anchors["label"].to_pylist())
    vectors = matrix(anchors["vector"].combine_chunks())
    far = np.int64(1) << 62
    everything = np.full((len(ids), 1), far)
    own = _best(coded, Queries(ids, labels, vectors, -everything, everything), True, positives).toArrow()
    # At most ``positives`` rows for each anchor of the group.
    anchor, place = own["anchor"].to_numpy(), own["rank"].to_numpy() - 1
    positive, score = own["id"].to_numpy(), own["score"].to_numpy()
    low, high = np.full((len(ids), positives), far), np.full((len(ids), positives), -far)
    low[anchor, place], high[anchor, place] = -(-percent * score // 100), score
    found = _best(coded, Queries(ids, labels, vectors, low, high), False, negatives)
    pairs = coded.sparkSession.createDataFrame(
        pa.table({"anchor": anchor, "place": place.astype(np.int64), "anchor_id": ids[anchor],
                  "positive_id": positive, "positive_score": score}))
    return found.join(F.broadcast(pairs), ["anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine(rows: DataFrame, is_anchor: str, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80,
         scale: int = 256, group: int = ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which the SQL condition ``is_anchor`` on ``id``
    holds.  Scores are inner products of the scaled vectors.  An anchor's
    positives are its best matches of the same label.  The negatives of a
    positive are the best matches of other labels that score no higher than it
    and at least ``percent`` percent of it.

    Rows without an id or a label take no part; ``integer_vectors`` says which
    vectors are left out.  Rows with an anchor's own id never match it.  Of
    several anchors with one id the one with the smallest label and vector
    counts; other repeated rows match each time.  An empty table gives an empty
    result.
    """
    spark = rows.sparkSession
    if checkpoint_root(spark) is None:
        raise ValueError("hard negatives need spark.checkpoint.dir, a folder that all executors share")
    vectors = integer_vectors(rows, scale, id_col, vector_col, label_col).dropna(subset=["id", "label"])
    coded = with_codes(vectors.withColumn("id", F.col("id").cast("long"))).checkpoint()
    anchors = (coded.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
                    .select("id", "a.label", "a.vector"))
    groups = max(1, math.ceil(2 * anchors.count() / group))  # half full, so that hashing never overfills one
    number = F.pmod(F.xxhash64("id"), F.lit(groups))
    results = []
    for k in range(groups):
        chosen = anchors.filter(number == k).toArrow()
        if chosen.num_rows:
            found = _negatives(coded, chosen, positives, negatives, percent)
            results.append(found if groups == 1 else found.checkpoint())
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results)
