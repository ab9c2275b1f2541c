"""Running aggregates over an arrival order, without single-task windows.

A plain ``Window.orderBy(seq)`` (or ``partitionBy(hot_key).orderBy(seq)``)
sends every row of the frame to one task.  Here the order column is cut
into contiguous blocks; each block is aggregated on its own, a running
value is taken over the small table of block summaries, and that value
enters a window inside each block.  Work per task is bounded by the block
size, whatever the skew of the partition keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_ROWS_PER_BLOCK = 1 << 20
MAX_BLOCKS = 100_000
# Most keys whose names are broadcast to mark them for splitting into blocks.
MAX_HOT_KEYS = 10_000

_AGGS = {"max": F.max, "sum": F.sum, "min": F.min}


SEGMENTS = 16
# Bound on a block's offset from its origin, so far outliers cannot overflow
# a 64-bit block number.
_MAX_OFFSET = 1e15


def _offset(x: Column, origin: Column, width: Column) -> Column:
    return F.floor(F.least(F.greatest((x - origin) / width, F.lit(-_MAX_OFFSET)), F.lit(_MAX_OFFSET)))


def block_index(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK):
    """A function mapping the order column to block numbers that hold about
    ``rows_per_block`` rows each, whatever the shape of its distribution.

    One pass finds up to ``SEGMENTS`` approximate quantiles; each segment
    between neighbouring quantiles holds about the same number of rows and is
    cut into equal-width blocks.  A small tree of comparisons picks the
    segment, and one formula with the segment's origin and width (taken from
    literal arrays) numbers the block, so the expression stays small inside
    generated code.  Values below the 0.1 % or above the 99.9 % quantile
    extend the outer segments into sparse blocks of their own.  Block numbers
    never decrease along the order.  A frame that fits in one block gets a
    constant.  Returns None for an empty frame.
    """
    n = df.agg(F.count(F.lit(1))).first()[0]
    if not n:
        return None
    total = min(MAX_BLOCKS, math.ceil(n / rows_per_block))
    if total <= 1:
        return lambda col: F.lit(0).cast("bigint")
    segs = min(SEGMENTS, total)
    fractions = [0.001] + [k / segs for k in range(1, segs)] + [0.999]
    quantiles = F.percentile_approx(F.col(order_col).cast("double"), F.array(*[F.lit(f) for f in fractions]), 10_000)
    bounds = sorted(set(float(q) for q in df.agg(quantiles).first()[0]))
    if len(bounds) == 1:
        bounds.append(bounds[0] + 1.0)
    segs = len(bounds) - 1
    per_seg = math.ceil(total / segs)
    widths = [max((bounds[k + 1] - bounds[k]) / per_seg, 1.0) for k in range(segs)]
    origins = F.array(*[F.lit(b) for b in bounds[:-1]])
    steps = F.array(*[F.lit(w) for w in widths])

    def segment(x: Column, lo: int, hi: int) -> Column:
        if hi - lo == 1:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x < F.lit(bounds[mid]), segment(x, lo, mid)).otherwise(segment(x, mid, hi))

    def number(col: Column) -> Column:
        x = col.cast("double")
        k = segment(x, 0, segs)
        inside = _offset(x, F.get(origins, k), F.get(steps, k))
        low = F.when(k == 0, inside).otherwise(F.greatest(inside, F.lit(0)))
        clipped = F.when(k == segs - 1, low).otherwise(F.least(low, F.lit(per_seg - 1)))
        return (k * F.lit(per_seg) + clipped).cast("bigint")

    return number


def find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                  order_col: str | None = None) -> tuple[int, DataFrame | None]:
    """Keys with more than ``rows_per_block`` rows: how many (capped at
    ``MAX_HOT_KEYS + 1``) and, when there are at most ``MAX_HOT_KEYS``, a
    small frame of them built from the collected list, so it is neither
    recomputed nor unbounded.

    With ``order_col``, each big key also gets its own block origin and width
    (``_tw_lo``, ``_tw_width``) from its own 0.1 %-99.9 % range, so a key whose
    rows crowd into a short stretch of the order is still cut into blocks of
    about ``rows_per_block`` rows.  Chained running aggregates over the same
    keys can share one answer through their ``hot_keys`` argument.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tw_n")).filter(F.col("_tw_n") > rows_per_block)
    found = counts.select(*keys).limit(MAX_HOT_KEYS + 1).collect()
    if not found or len(found) > MAX_HOT_KEYS:
        return len(found), None
    spark = df.sparkSession
    hot = spark.createDataFrame(found, df.select(*keys).schema).withColumn("_tw_hot", F.lit(True))
    if order_col is None:
        return len(found), hot
    quantiles = F.percentile_approx(F.col(order_col).cast("double"), F.array(F.lit(0.001), F.lit(0.999)), 1000)
    stats = (_join_hot(df, keys, hot).filter(F.col("_tw_hot"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("_tw_n"), quantiles.alias("_tw_q"))
             .collect())
    widths = []
    for r in stats:
        lo, hi = float(r["_tw_q"][0]), float(r["_tw_q"][1])
        blocks = min(MAX_BLOCKS, max(1, math.ceil(r["_tw_n"] / rows_per_block)))
        widths.append(tuple(r[k] for k in keys) + (True, lo, float(max(1, math.ceil((hi - lo + 1) / blocks)))))
    schema = df.select(*keys).schema.add("_tw_hot", "boolean").add("_tw_lo", "double").add("_tw_width", "double")
    return len(found), spark.createDataFrame(widths, schema)


def _join_hot(df: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Left-join the (broadcast, at most MAX_HOT_KEYS rows) big-key frame on
    ``keys``, null equal to null; ``_tw_hot`` is false for other keys."""
    extra = [c for c in hot.columns if c not in keys]
    flags = F.broadcast(hot.select(*[F.col(k).alias(f"_tw_h{i}") for i, k in enumerate(keys)], *extra))
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_tw_h{i}"))
        cond = c if cond is None else cond & c
    return (df.join(flags, cond, "left")
              .withColumn("_tw_hot", F.coalesce(F.col("_tw_hot"), F.lit(False)))
              .drop(*[f"_tw_h{i}" for i in range(len(keys))]))


def with_blocks_of_big_keys(df: DataFrame, keys: Sequence[str], order_col: str, rows_per_block: int,
                            out: str) -> DataFrame | None:
    """Add ``out``, a block number along ``order_col`` for rows of keys with more
    than ``rows_per_block`` rows and 0 for others; None when no key is so big."""
    found, hot = find_hot_keys(df, keys, rows_per_block, order_col)
    if not found:
        return None
    if hot is None:
        return df.withColumn(out, block_index(df, order_col, rows_per_block)(F.col(order_col)))
    cut = _offset(F.col(order_col).cast("double"), F.col("_tw_lo"), F.col("_tw_width")).cast("bigint")
    return (_join_hot(df, list(keys), hot).withColumn(out, F.when(F.col("_tw_hot"), cut).otherwise(F.lit(0).cast("bigint")))
            .drop("_tw_hot", "_tw_lo", "_tw_width"))


def running_aggregate(df: DataFrame, value: Column | str, how: str, order_by: Sequence[str],
                      partition_by: Sequence[str] = (), inclusive: bool = True,
                      out: str = "running", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                      width: float | None = None, hot_keys: tuple[int, DataFrame] | None = None) -> DataFrame:
    """Add ``out`` = running ``how`` ('max', 'min' or 'sum') of ``value`` over
    rows in ``order_by`` order, per ``partition_by`` group (all rows when empty).

    ``inclusive`` counts the row itself; otherwise only strictly earlier rows
    count and the first row gets null.  ``order_by`` must order rows uniquely;
    its first column decides the blocks.  ``width`` is the block width of that
    column or, better, a block numbering of it (see ``block_index``); a
    block numbering is computed from ``df`` when needed and not given.

    Plan: keys with at most ``rows_per_block`` rows keep one block, so they
    get a plain window per key.  Rows of bigger keys (or of the whole frame
    when there are no keys) are cut into blocks of the order column; each
    block is aggregated, a running value over earlier blocks is taken on that
    small table and added back as one carry row at the head of each block,
    and one window per (key, block) finishes the job.  The data is shuffled
    once, and no task holds more than one block of a big key.  The list of
    big keys is broadcast only when its length is checked to be at most
    ``MAX_HOT_KEYS``; beyond that every key is cut into blocks.
    """
    if how not in _AGGS:
        raise ValueError(f"unsupported running aggregate: {how}")
    agg = _AGGS[how]
    order_by = list(order_by)
    keys = list(partition_by)
    val = F.col(value) if isinstance(value, str) else value
    blk, rv, carry = "_tw_blk", "_tw_val", "_tw_carry"
    base = df.withColumn(rv, val)
    value_type = base.schema[rv].dataType
    frame_end = Window.currentRow if inclusive else -1

    if keys:
        n_hot, hot = (hot_keys if hot_keys is not None
                      else find_hot_keys(df, keys, rows_per_block, order_col=order_by[0]))
    else:
        n_hot, hot = 0, None
    if keys and n_hot == 0:
        plain = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, frame_end)
        return base.withColumn(out, agg(rv).over(plain)).drop(rv)

    per_key = keys and hot is not None and "_tw_width" in hot.columns
    index = width if callable(width) else None
    if not per_key and width is None:
        index = block_index(df, order_by[0], rows_per_block)
        if index is None:
            return df.withColumn(out, F.lit(None).cast(value_type))
    if keys and hot is not None:
        base = _join_hot(base, keys, hot)
        if per_key:
            cut = _offset(F.col(order_by[0]).cast("double"), F.col("_tw_lo"), F.col("_tw_width")).cast("bigint")
        elif index is not None:
            cut = index(F.col(order_by[0]))
        else:
            cut = _offset(F.col(order_by[0]).cast("double"), F.lit(0.0), F.lit(width)).cast("bigint")
        base = (base.withColumn(blk, F.when(F.col("_tw_hot"), cut).otherwise(F.lit(0).cast("bigint")))
                    .drop("_tw_lo", "_tw_width"))
        split = base.filter(F.col("_tw_hot"))
    else:
        if index is not None:
            cut = index(F.col(order_by[0]))
        else:
            cut = _offset(F.col(order_by[0]).cast("double"), F.lit(0.0), F.lit(width)).cast("bigint")
        base = base.withColumn(blk, cut).withColumn("_tw_hot", F.lit(True))
        split = base

    across = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carries = (split.groupBy(*keys, blk).agg(agg(rv).alias("_tw_bv"))
                   .select(*keys, blk, agg("_tw_bv").over(across).cast(value_type).alias(rv),
                           F.lit(True).alias(carry))
                   .filter(F.col(rv).isNotNull()))
    rows = base.withColumn(carry, F.lit(False)).unionByName(carries, allowMissingColumns=True)

    inside = (Window.partitionBy(*keys, blk).orderBy(F.col(carry).desc(), *order_by)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    result = rows.withColumn(out, agg(rv).over(inside)).filter(~F.col(carry))
    return result.drop(blk, rv, carry, "_tw_hot")
