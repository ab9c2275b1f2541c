"""Word-count feeds: running counts of short words and the stamped long-word feed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor

from tidewater.functions.timefmt import floor_micros, format_text, parse_interval
from tidewater.operators import words as w
from tidewater.live.state import ROWS_OUT, columns_in_order, with_state

RUNNING_SCHEMA = "line_id bigint, pos int, word string, running_count bigint, first_us bigint"


class WordTotal(StatefulProcessor):
    """A word's occurrences so far and when the first of them arrived."""

    def init(self, handle) -> None:
        self.total = handle.getValueState("total", "total bigint, first_us bigint")

    def handleInputRows(self, key, rows, timerValues):
        window, line, pos, arrived = columns_in_order(rows, ["window", "line_id", "pos"], "arrived_us")
        total, first = self.total.get() if self.total.exists() else (0, int(arrived[0]))
        # Each window is counted, and adds to what the windows before it hold.
        _, starts, counts = np.unique(window, return_index=True, return_counts=True)
        before = total + np.cumsum(counts) - counts
        running = np.repeat(before - starts, counts) + np.arange(len(window)) + 1
        self.total.update((int(running[-1]), first))
        for start in range(0, len(line), ROWS_OUT):
            part = slice(start, start + ROWS_OUT)
            yield pd.DataFrame({"line_id": line[part], "pos": pos[part].astype(np.int32), "word": key[0],
                                "running_count": running[part], "first_us": first})

    def close(self) -> None:
        pass


def short_word_running_counts(text_lines: DataFrame, pivot: int = 5, size: str = "3 seconds") -> DataFrame:
    """For every occurrence of a word shorter than ``pivot``, its running count
    so far and 'out: ' with the arrival time of its first occurrence, counted
    window by window of arrival time."""
    words = w.tokenize(text_lines, keep=["line_id", "received_at"]).filter(F.length("word") < pivot)
    arrived = F.unix_micros("received_at")
    rows = words.select("line_id", "pos", "word", arrived.alias("arrived_us"),
                        floor_micros(arrived, parse_interval(size)).alias("window"))
    return with_state(rows, ["word"], WordTotal(), RUNNING_SCHEMA).select(
        "line_id", "pos", "word", "running_count",
        F.concat(F.lit("out: "), format_text(F.timestamp_micros("first_us"))).alias("stamp"))


def long_word_feed(text_lines: DataFrame, pivot: int = 5) -> DataFrame:
    """Each occurrence of a word longer than ``pivot`` as a stamped text line
    (stateless: the batch operators apply to the feed as they are)."""
    words = w.tokenize(text_lines, keep=["line_id", "received_at"])
    return w.stamped_lines(words.filter(F.length("word") > pivot), "received_at").select(
        "line_id", "pos", "word", "stamp", "line")
