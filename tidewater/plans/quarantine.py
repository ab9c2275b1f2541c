"""One quarantine for all raw feeds and files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.quarantine import RULES, set_aside
from tidewater.session import use_utc
from tidewater.sources.tables import read_table


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that a load sets aside, with its table and the reason."""
    use_utc(spark)
    return reduce(DataFrame.unionByName, [set_aside(read_table(spark, base_dir, name), name) for name in RULES])
