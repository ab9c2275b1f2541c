"""Starting and finishing live queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(df: DataFrame, checkpoint: str, sink: str = "parquet", path: str | None = None,
          output_mode: str = "append", available_now: bool = False, query_name: str | None = None,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a live query writing to ``sink`` (a file format, 'console'
    or 'memory') with its progress kept in ``checkpoint``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).format(sink)
    if path:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(df: DataFrame, checkpoint: str, sink: str = "parquet", path: str | None = None,
                  output_mode: str = "append", query_name: str | None = None, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop; a later call resumes
    from the checkpoint with only the new input.  ``timeout_s`` bounds the
    wait; without it a backlog takes as long as it needs."""
    q = start(df, checkpoint, sink, path, output_mode, available_now=True, query_name=query_name)
    try:
        if timeout_s is None:
            q.awaitTermination()
        elif not q.awaitTermination(timeout_s):
            raise TimeoutError(f"live query did not finish within {timeout_s} s")
    finally:
        q.stop()
    if q.exception():
        raise q.exception()
