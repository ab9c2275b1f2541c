"""Stateful threshold alerts expressed as running counts.

A buffer that collects readings above a threshold and empties after every
``count``-th one is fully described by the running number ``c`` of
breaches: a breach alerts exactly when ``c`` is a multiple of ``count``, and
the alert lists the breaches numbered ``c - count + 1 .. c``.  So the batch
form needs a running count (block-wise, see ``ordering``) and a window over
each group of ``count`` consecutive breaches; no row-at-a-time state and no
single task holding a key's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType

from tidewater.operators.ordering import DEFAULT_ROWS_PER_BLOCK, running_aggregate

ZERO, ALERT, PASS = "zero", "alert", "pass"


def threshold_alerts(df: DataFrame, keys: Sequence[str] = ("key",), value: str = "value", seq: str = "seq",
                     threshold: int = 90, count: int = 3,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, width=None) -> DataFrame:
    """Add ``kind`` ('zero', 'alert' or 'pass') and ``values`` (the buffered
    readings of an alert, in arrival order; null otherwise).

    One buffer per ``keys`` group, or a single shared buffer when ``keys`` is
    empty.  A zero reading is 'zero' and never buffered.  A reading above
    ``threshold`` enters the buffer; the ``count``-th buffered reading raises
    the alert and empties it.  Lower readings neither enter nor reset it.
    """
    keys = list(keys)
    breach = (F.col(value) != 0) & (F.col(value) > threshold)
    d = df.withColumn("_tw_breach", F.coalesce(breach, F.lit(False)))
    d = running_aggregate(d, F.col("_tw_breach").cast("bigint"), "sum", [seq], keys,
                          out="_tw_c", rows_per_block=rows_per_block, width=width)
    # Breaches numbered c - count + 1 .. c share one buffer fill; a window over
    # breach rows only, partitioned by key and fill, lists each fill so far.
    fill = Window.partitionBy(*keys, "_tw_g").orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = (d.filter(F.col("_tw_breach"))
             .withColumn("_tw_g", F.floor((F.col("_tw_c") - 1) / count).cast("bigint"))
             .withColumn("_tw_vals", F.collect_list(F.col(value)).over(fill)))
    full = F.size("_tw_vals") == count
    hits = (hits.withColumn("kind", F.when(full, F.lit(ALERT)).otherwise(F.lit(PASS)))
                .withColumn("values", F.when(full, F.col("_tw_vals")))
                .drop("_tw_g", "_tw_vals"))
    rest = (d.filter(~F.col("_tw_breach"))
             .withColumn("kind", F.when(F.col(value) == 0, F.lit(ZERO)).otherwise(F.lit(PASS)))
             .withColumn("values", F.lit(None).cast(ArrayType(df.schema[value].dataType))))
    return hits.unionByName(rest).drop("_tw_breach", "_tw_c")


def running_sum(df: DataFrame, keys: Sequence[str], value: str, seq: str = "seq", out: str = "running_sum",
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, width=None) -> DataFrame:
    """Add the running total of ``value`` per key, up to and including each row."""
    return running_aggregate(df, value, "sum", [seq], list(keys), inclusive=True, out=out,
                             rows_per_block=rows_per_block, width=width)
