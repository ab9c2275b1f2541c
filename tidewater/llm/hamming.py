"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code has one bit per dimension: whether its value is above zero.
Codes are cut into 16-bit segments with a lookup table each.  A search grows
the radius segment by segment; a code that has not been met yet then differs
by more than the searched radius in every segment, so its total distance has
a lower bound, and the search ends when the k-th verified distance lies within it.

Queries and codes are dealt out in blocks, every pair of blocks is one task's
search, and the nearest of all blocks are merged.  Equal codes are searched
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

SEGMENT_BITS = 16
CODES_PER_BLOCK = 1 << 19
QUERIES_PER_BLOCK = 1 << 16


@cache
def masks(radius: int) -> np.ndarray:
    """All 16-bit values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.uint16)


class SegmentIndex:
    """Multi-index hash tables over distinct codes (rows of 16-bit segments)."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, s], kind="stable") for s in range(codes.shape[1])]
        self.starts = [np.searchsorted(codes[o, s], np.arange((1 << SEGMENT_BITS) + 1))
                       for s, o in enumerate(self.order)]

    def _bucket_rows(self, segment: int, values: np.ndarray) -> np.ndarray:
        start, end = self.starts[segment][values], self.starts[segment][values.astype(np.int64) + 1]
        size = end - start
        found = size > 0
        start, size = start[found], size[found]
        return self.order[segment][np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all codes within the k-th smallest distance."""
        count, segments = self.codes.shape
        seen = np.zeros(count, bool)
        rows, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            probes = masks(radius)
            for s in range(segments):
                # More probes than codes: verify the codes themselves.
                new = np.arange(count) if len(probes) > count else self._bucket_rows(s, query[s] ^ probes)
                new = new[~seen[new]]
                seen[new] = True
                rows = np.concatenate((rows, new))
                distances = np.concatenate((distances, np.bitwise_count(self.codes[new] ^ query).sum(1, dtype=np.int64)))
                covered = (s + 1) * (radius + 1) + (segments - s - 1) * radius - 1
                if len(rows) == count or (distances <= covered).sum() >= k:
                    limit = np.partition(distances, k - 1)[k - 1] if len(rows) > k else SEGMENT_BITS * segments
                    near = distances <= limit
                    return rows[near], distances[near]
        return rows, distances


def binary_codes(vectors: DataFrame, bits: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, code) with one bit for each of ``bits`` dimensions.

    Missing dimensions and null values count as 0; rows whose id or whole
    vector is null have no code and are left out.
    """
    width = -(-bits // SEGMENT_BITS) * SEGMENT_BITS
    rows = vectors.select(vectors[id_col].cast("long"), vectors[vector_col].cast("array<double>")).dropna()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((batch.num_rows, width), bool)
            column = batch.column(1)
            sizes = np.diff(column.offsets.to_numpy())
            flat = column.flatten().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(batch.num_rows), sizes)
            place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            values[row, place] = flat > 0
            packed = np.packbits(values, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in packed], pa.binary())],
                                             ["id", "code"])

    return rows.mapInArrow(encode, "id long, code binary")


def _segments(codes: pd.Series) -> np.ndarray:
    raw = b"".join(map(bytes, codes))
    return np.frombuffer(raw, np.uint16).reshape(len(codes), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, neighbor_id, distance): each query's ``k`` nearest rows.

    Distances are exact Hamming distances of the codes, ties go to the smaller
    id, and a row is no neighbour of itself (of its id).  A query gets fewer
    rows only if there are fewer other ids; repeated rows count once.
    """
    spark = vectors.sparkSession
    widest = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0
    every = binary_codes(vectors, max(widest, 1), id_col, vector_col).distinct()
    asked = binary_codes(queries, max(widest, 1), id_col, vector_col).distinct()
    # With k + 1 ids of each code, k remain when a query drops itself.
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    codes = (every.withColumn("place", place).filter(F.col("place") <= k + 1)
                  .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")).checkpoint())
    wanted = asked.select("code").distinct().checkpoint()
    n_codes, n_wanted = codes.count(), wanted.count()
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    code_blocks = max(1, -(-n_codes // CODES_PER_BLOCK))
    query_blocks = max(1, -(-n_wanted // QUERIES_PER_BLOCK), min(n_wanted // 32, spread // code_blocks))

    block = lambda n: F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")
    every_block = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = wanted.select("code", block(query_blocks).alias("q"), every_block(code_blocks).alias("c"))
    right = codes.select("code", "ids", block(code_blocks).alias("c"), every_block(query_blocks).alias("q"))

    def search(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[bytes, int, int]] = []
        if len(asked) and len(known):
            index, ids = SegmentIndex(_segments(known["code"])), known["ids"].tolist()
            for code, query in zip(asked["code"], _segments(asked["code"])):
                rows, distances = index.nearest(query, k + 1)
                near = sorted((int(d), int(i)) for r, d in zip(rows, distances) for i in ids[r])
                found += [(bytes(code), i, d) for d, i in near[:k + 1]]
        return pd.DataFrame(found, columns=["code", "neighbor_id", "distance"])

    near = (left.groupBy("q", "c").cogroup(right.groupBy("q", "c"))
                .applyInPandas(search, "code binary, neighbor_id long, distance int"))
    best = Window.partitionBy("code").orderBy("distance", "neighbor_id")
    near = near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    near = near.groupBy("code").agg(F.array_sort(F.collect_list(F.struct("distance", "neighbor_id"))).alias("near"))
    own = F.slice(F.filter("near", lambda n: n["neighbor_id"] != F.col("id")), 1, k)
    return (asked.join(near, "code").select(F.col("id").alias("query_id"), F.posexplode(own).alias("rank", "n"))
                 .select("query_id", (F.col("rank") + 1).alias("rank"), "n.neighbor_id", "n.distance"))
