"""Vectors of numbers as whole numbers, so that distances and products are exact."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def largest_component(length: int) -> int:
    """Greatest magnitude with which four squared distances of vectors of this
    length still add up within 62 bits."""
    return math.isqrt((1 << 58) // max(length, 1))


def integer_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with each component x as floor(scale * x).

    Rows whose vector is null or empty, or holds null or non-finite components,
    are left out, and so are vectors of another length than the table's first.
    Components beyond ``largest_component`` count as that value.
    """
    whole = (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    kept = rows.filter(F.coalesce(whole, F.lit(False)))
    first = kept.select(F.size(vector_col).alias("length")).first()
    length = first.length if first else 0
    most = F.lit(largest_component(length))
    scaled = F.transform(vector_col, lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), -most), most)
                         .cast("int"))
    return (kept.filter(F.size(vector_col) == length)
                .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled.alias("vector")))


def matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """The vectors of an Arrow list column as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind)


def exact_kind(largest: int, length: int) -> type:
    """The faster number type in which products of such vectors have no rounding."""
    return np.float64 if 4 * largest * largest * length < 1 << 53 else np.int64
