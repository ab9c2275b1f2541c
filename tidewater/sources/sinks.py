"""Writing results: text lines, tables and quarantines, in batch or as feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery


def write_lines(df: DataFrame, line: Column | str = "line", path: str | None = None,
                checkpoint: str | None = None, available_now: bool = True,
                output_mode: str = "append") -> StreamingQuery | None:
    """Write one text line per record to ``path``, or print to the console
    when there is no path.  A live frame starts a query (returned) that
    needs ``checkpoint`` when writing to a path."""
    col = F.col(line) if isinstance(line, str) else line
    out = df.select(col.alias("value"))
    if df.isStreaming:
        writer = out.writeStream.outputMode(output_mode)
        if available_now:
            writer = writer.trigger(availableNow=True)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        if path:
            return writer.format("text").option("path", path).start()
        return writer.format("console").option("truncate", "false").start()
    if path:
        out.write.mode("overwrite").text(path)
    else:
        out.show(truncate=False)
    return None


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a typed table as parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append rejected records (with their id, line and reason) to a quarantine table."""
    df.write.mode("append").parquet(path)
