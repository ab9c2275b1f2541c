"""Stored tables: the input tables by name, and versioned tables that jobs
keep current by merging batches into them (insert or update by key)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Parquet keeps projection and filter push-down, so callers select only
    the columns they use and Catalyst prunes the scan.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of a versioned table (folders ``v=<n>``).

    A write job puts ``_SUCCESS`` into its folder after all files are in place,
    so a version without it is incomplete and never read.
    """
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    names = [status.getPath().getParent().getName()[2:] for status in found or []]
    return sorted(int(name) for name in names if name.isdigit())


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version of a versioned table, or None before the first merge."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/v={versions[-1]}")


def commit_version(spark: SparkSession, path: str, df: DataFrame) -> int:
    """Write ``df`` as the next version of the table and return its number.

    Readers only see a version once its write has committed, so a failed
    write leaves the previous version current and the merge can be retried.
    """
    versions = _versions(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/v={nxt}")
    return nxt


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, key: str, order: str) -> int:
    """Insert-or-update by ``key``: each key keeps its row with the greatest
    ``order``, so a batch only replaces a row with a later one and rerunning
    a batch leaves the table unchanged."""
    current = read_current(spark, path)
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    cols = [c for c in rows.columns if c not in (key, order)]
    pick = F.max_by(F.struct(F.col(order), *[F.col(c) for c in cols]), F.col(order)).alias("_tw_last")
    merged = rows.groupBy(key).agg(pick).select(key, *[F.col(f"_tw_last.{c}").alias(c) for c in [order, *cols]])
    return commit_version(spark, path, merged.select(*rows.columns))


def merge_counts(spark: SparkSession, path: str, batch: DataFrame, key: str, order: str, latest: str) -> int:
    """Insert-or-update a per-key summary (``last_<latest>`` = greatest
    ``latest``, ``records`` = rows, ``last_<order>`` = greatest ``order``)
    with the rows of a batch.

    Batches arrive in ``order``; rows at or below a key's stored
    ``last_<order>`` were already counted, so rerunning a batch changes nothing.
    """
    last, top = f"last_{order}", f"last_{latest}"
    summary = [key, top, "records", last]
    current = read_current(spark, path)
    b = batch.select(F.col(key), F.col(latest).alias("_tw_v"), F.col(order).alias("_tw_o"))
    if current is not None:
        seen = current.select(key, F.col(last).alias("_tw_seen"))
        b = (b.join(seen, key, "left")
              .filter(F.col("_tw_seen").isNull() | (F.col("_tw_o") > F.col("_tw_seen"))).drop("_tw_seen"))
    delta = b.groupBy(key).agg(F.max("_tw_v").alias(top), F.count(F.lit(1)).alias("records"),
                               F.max("_tw_o").alias(last))
    if current is not None:
        both = current.select(*summary).unionByName(delta.select(*summary))
        delta = both.groupBy(key).agg(F.max(top).alias(top), F.sum("records").cast("bigint").alias("records"),
                                      F.max(last).alias(last))
    return commit_version(spark, path, delta.select(*summary))
