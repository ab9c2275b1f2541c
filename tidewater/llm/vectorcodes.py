"""Vector compression: each vector becomes a few one-byte codes.

Vectors are cut into consecutive parts, and every part position has a codebook
of at most 256 entries, fitted by k-means.  The nearest entries are found with
balls.  An entry's ball holds the parts that the round before assigned to it.
An entry c can only be as near to a part x as x's present entry h if
``|c - h| <= 2 |x - h|``, so

- only entries within twice the ball's radius are neighbours of the ball,
- parts in its stable core, closer to h than half the way to the nearest
  neighbour, keep their code without any comparison, and
- the other parts are compared ring by ring with the neighbours in their reach.

All numbers are integers, so these tests and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.vectors import exact_kind, integer_vectors, matrix
from tidewater.session import checkpoint_root

# Labels whose error totals are sent to every task; with more, they are joined by a shuffle.
MAX_BROADCAST_LABELS = 10_000


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = exact_kind(int(largest), points.shape[1])
    p, e = points.astype(kind), entries.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)


class Balls:
    """The entries of one codebook with the distances between them."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = squared_distances(entries, entries)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)

    def assign(self, points: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point and its squared distance, given any
        present entry of each; of equally near entries the first."""
        code = home.copy()
        error = np.square(points - self.entries[home]).sum(1)
        by_home = np.argsort(home, kind="stable")
        for ball in np.split(by_home, np.flatnonzero(np.diff(home[by_home])) + 1):
            if not len(ball):
                continue
            h = home[ball[0]]
            reach = np.searchsorted(self.gaps[h], 4 * error[ball], "right")
            rings = np.where(reach > 1, np.frexp(reach)[1], 0)  # ring r: fewer than 2^r entries in reach
            for ring in np.unique(rings[rings > 0]):
                inside = rings == ring
                near = np.sort(self.order[h, :reach[inside].max()])
                distances = squared_distances(points[ball[inside]], self.entries[near])
                best = distances.argmin(1)
                code[ball[inside]] = near[best]
                error[ball[inside]] = distances[np.arange(len(best)), best]
        return code, error


def _assign(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Give every part its nearest entry, starting from the codes of ``state``."""
    shared = state.sparkSession.sparkContext.broadcast(codebooks)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [Balls(entries) for entries in shared.value]
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = dict(zip(batch.schema.names, batch.columns))
            parts = matrix(columns["vector"]).reshape(batch.num_rows, len(balls), -1)
            home = matrix(columns["codes"])
            found = [b.assign(parts[:, p], home[:, p]) for p, b in enumerate(balls)]
            codes = np.stack([code for code, _ in found], 1).astype(np.int32)
            ends = pa.array(np.arange(0, codes.size + 1, len(balls), dtype=np.int32))
            columns["codes"] = pa.ListArray.from_arrays(ends, pa.array(codes.reshape(-1)))
            columns["error"] = pa.array(sum(error for _, error in found))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return state.mapInArrow(step, state.schema)


def _averages(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the floored mean of its parts."""
    parts, entries, width = codebooks.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column(0)).reshape(-1, width)
            place = (matrix(batch.column(1)) + np.arange(parts) * entries).reshape(-1)
            order = np.argsort(place, kind="stable")
            starts = np.flatnonzero(np.diff(place[order], prepend=-1))
            counted = np.column_stack((np.ones(len(vectors), np.int64), vectors))
            sums[place[order][starts]] += np.add.reduceat(counted[order], starts)
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["entry", "sums"])

    added = (state.select("vector", "codes").mapInArrow(partial, "entry long, sums array<long>")
                  .groupBy("entry").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width + 1)]))
    moved = codebooks.reshape(-1, width).copy()
    for row in added.collect():  # at most one row for each entry
        moved[row.entry] = [total // row.s0 for total in row[2:]]
    return moved.reshape(codebooks.shape)


def _with_label_totals(coded: DataFrame) -> DataFrame:
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    few = totals.limit(MAX_BROADCAST_LABELS + 1).collect()
    if len(few) <= MAX_BROADCAST_LABELS:
        totals = F.broadcast(coded.sparkSession.createDataFrame(few, totals.schema))
    totals = totals.withColumnRenamed("label", "total_of")
    return coded.join(totals, coded["label"].eqNullSafe(totals["total_of"]), "left").drop("total_of")


def codebook_text(codebooks: np.ndarray) -> str:
    """All components in order of part, entry and position, joined by commas."""
    return ",".join(map(str, codebooks.reshape(-1).tolist()))


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """(id, label, codes, error, label_error, codebooks_sha256) for every whole vector.

    ``codes`` holds the entry of each part, ``error`` the squared distance to
    them, and ``label_error`` the sum of errors over rows of the same label
    (nulls together).  The codebooks start as the parts of the vectors with the
    smallest ids (null ids last) and move ``rounds`` times; entries that no part
    uses stay.  With fewer rows than ``entries`` the codebooks are shorter.
    Repeated rows count each time, and an empty table gives an empty result.
    See ``integer_vectors`` for the rows that are left out.
    """
    if checkpoint_root(rows.sparkSession) is None:
        raise ValueError("vector codes need spark.checkpoint.dir, a folder that all executors share")
    vectors = integer_vectors(rows, scale, id_col, vector_col, label_col)
    seeds = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if seeds and len(seeds[0].vector) % parts:
        raise ValueError(f"vectors of length {len(seeds[0].vector)} cannot be cut into {parts} equal parts")
    codebooks = np.array([s.vector for s in seeds], np.int64).reshape(len(seeds), parts, -1 if seeds else 1)
    codebooks = codebooks.transpose(1, 0, 2).copy()
    state = vectors.withColumn("codes", F.array(*[F.lit(0)] * parts)).withColumn("error", F.lit(0).cast("long"))
    for _ in range(rounds if seeds else 0):
        state = _assign(state, codebooks).checkpoint()
        codebooks = _averages(state, codebooks)
    coded = _assign(state, codebooks).drop("vector").checkpoint()
    digest = hashlib.sha256(codebook_text(codebooks).encode()).hexdigest()
    return _with_label_totals(coded).withColumn("codebooks_sha256", F.lit(digest)).withColumnRenamed("id", id_col)
