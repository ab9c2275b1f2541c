"""Session settings the jobs rely on.

All text-to-time conversions in this library read and print UTC, so jobs pin
the session time zone.  Checkpoints go to the shared folder named by
``spark.checkpoint.dir``; a session that lacks it cannot run the iterative or
live jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "tidewater", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this library."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every parsed or printed time assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session (``spark.checkpoint.dir``),
    or None when the session names none.

    The folder must be visible to every executor.  It is read from the
    session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        spark.sparkContext.setCheckpointDir(path)
    return path or None
