"""Reports of inactive organisations on the activity feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

INACTIVITY_SCHEMA = "org_id string, last_seen timestamp, reported_at timestamp"


def inactivity_monitor(activity: DataFrame, idle_seconds: int = 60) -> DataFrame:
    """Report an organisation once ``idle_seconds`` of processing time pass
    without a record from it.  Uses a processing-time timeout per
    organisation; the state is dropped after the report until it sends again."""
    import pandas as pd

    def step(key, batches, state):
        if state.hasTimedOut:
            (last,) = state.get
            state.remove()
            return iter([pd.DataFrame({"org_id": [key[0]], "last_seen": [pd.Timestamp(last)],
                                       "reported_at": [pd.Timestamp.now(tz="UTC").tz_localize(None)]})])
        latest = None
        for pdf in batches:
            m = pdf["received_at"].max()
            latest = m if latest is None or m > latest else latest
        if state.exists and state.get[0] is not None and (latest is None or state.get[0] > latest):
            latest = state.get[0]
        state.update((latest,))
        state.setTimeoutDuration(idle_seconds * 1000)
        return iter([])

    return (activity.select("org_id", "received_at").groupBy("org_id")
                    .applyInPandasWithState(step, INACTIVITY_SCHEMA, "last_seen timestamp", "append",
                                            GroupStateTimeout.ProcessingTimeTimeout))
