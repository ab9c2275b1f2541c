"""Paragraphs that occur in more than one place, exactly or nearly, by MinHash banding.

A paragraph is a whole line.  The pieces of long lines are compared too: they are
cut at words that the text itself selects (those whose hash is the lowest
around), so a passage copied into the middle of another line is cut at the same
words there.

Paragraphs that agree in all values of one band meet in its list.  Those that
are similar by their exact Jaccard similarity are linked, and of each component
of links one paragraph stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.batches import key_map, text_slices, wanted
from tidewater.llm.neardup import PERCENT, TEXT_BYTES, WORDS, linked_sets, marks, meeting_lists
from tidewater.llm.shingles import STEP, distinct, find_words, mixed

# Shorter lines have no whole shingle; they are common phrases and are left alone.
MIN_WORDS = WORDS
# A long line is cut where a word's hash is the lowest of this many on each side,
# all in the line, so that no piece has fewer words.
CUT_RADIUS = 6
# Lines from so many words on are long: two pieces of the expected size.
LONG_WORDS = 2 * (2 * CUT_RADIUS + 1)

# With 8 bands of 3 values, paragraphs that are 80 % similar meet with a
# probability of 99.7 %, those that are 10 % similar with one of 0.8 %.
BANDS = 8
ROWS = 3
SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * STEP)
# Smaller sets are 80 % similar only if they are equal, and then they are one node.
BANDED = 4


def _cuts(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Words at which the lines ``first`` to ``last`` are cut, the earliest of equal ones."""
    if len(hashes) <= 2 * CUT_RADIUS:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view
    centre = hashes[CUT_RADIUS:-CUT_RADIUS]
    earlier = windows(hashes, CUT_RADIUS).min(1)[:len(centre)]
    later = windows(hashes[CUT_RADIUS:], CUT_RADIUS + 1).min(1)
    found = np.flatnonzero((centre < earlier) & (centre == later)) + CUT_RADIUS
    line = np.searchsorted(first, found, "right") - 1
    long = last[line] - first[line] + 1 >= LONG_WORDS
    return found[long & (found - first[line] >= CUT_RADIUS) & (last[line] - found >= CUT_RADIUS)]


class Paragraphs:
    """The paragraphs of a text: whole lines, then the pieces of long lines.

    ``start`` and ``end`` are byte positions.  ``line`` is the place of a
    piece's line among the paragraphs, -1 for whole lines.
    """

    def __init__(self, text: bytes) -> None:
        raw = np.frombuffer(text, np.uint8)
        starts, ends, hashes = find_words(raw, np.array([0, len(raw)]))
        new = np.diff(np.cumsum(raw == 10)[starts], prepend=-1) != 0
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1
        cuts = _cuts(mixed(hashes), first, last)
        whole = last - first + 1 >= MIN_WORDS
        place = np.cumsum(whole) - 1
        cut_lines = np.unique(np.searchsorted(first, cuts, "right") - 1)
        begin = np.sort(np.concatenate((first[cut_lines], cuts)))
        line = np.searchsorted(first, begin, "right") - 1
        after = np.append(begin[1:], len(starts))
        self.first = np.concatenate((first[whole], begin))
        self.last = np.concatenate((last[whole], np.minimum(after - 1, last[line])))
        self.line = np.concatenate((np.full(whole.sum(), -1), place[line]))
        self.start, self.end = starts[self.first], ends[self.last]
        self._sets(hashes)

    def _sets(self, hashes: np.ndarray) -> None:
        """``shingles`` of all paragraphs one after another, each from ``begin`` on,
        the number ``n`` of distinct ones, and the ``node`` that equal sets share."""
        counts = self.last - self.first + 2 - WORDS
        self.begin = np.cumsum(counts) - counts
        if not len(counts):
            self.shingles, self.n, self.node = np.zeros(0, np.uint64), counts, counts
            return
        shingles = np.full(len(hashes) - WORDS + 1, WORDS, np.uint64)
        for k in range(WORDS):
            shingles = shingles * STEP + hashes[k:len(shingles) + k]
        owner = np.repeat(np.arange(len(counts)), counts)
        self.shingles = mixed(shingles)[np.arange(len(owner)) + (self.first - self.begin)[owner]]
        ordered = self.shingles[np.lexsort((self.shingles, owner))]
        once = np.append(True, (np.diff(ordered) != 0) | (np.diff(owner) != 0))
        self.n = np.add.reduceat(once.astype(np.int64), self.begin)
        self.node = np.add.reduceat(np.where(once, mixed(ordered * np.uint64(0xD6E8FEB86659FD93)), np.uint64(0)), self.begin).view(np.int64)

    def bands(self) -> np.ndarray:
        """One value for each paragraph and band of MinHashes."""
        lowest = [np.minimum.reduceat(mixed(self.shingles ^ seed), self.begin) for seed in SEEDS]
        return np.stack([mixed((lowest[ROWS * k] * STEP + lowest[ROWS * k + 1]) * STEP + lowest[ROWS * k + 2] + np.uint64(k))
                         for k in range(BANDS)], axis=1).view(np.int64)

    def shingle_set(self, paragraph: int) -> np.ndarray:
        """Sorted distinct shingle hashes of one paragraph."""
        start = self.begin[paragraph]
        return distinct(self.shingles[start:start + self.last[paragraph] - self.first[paragraph] + 2 - WORDS])


def _places(rows: DataFrame) -> DataFrame:
    """(doc, start, end, node, line, line_start) of every paragraph of ``rows``
    (doc, text); the last two are the node and start of a piece's line."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=TEXT_BYTES):
            parts = [[np.zeros(0, np.int64)] for _ in range(6)]
            sizes = []
            for text in batch.column(1).to_pylist():
                found = Paragraphs(text or b"")
                sizes.append(len(found.node))
                if sizes[-1]:
                    for part, column in zip(parts, (found.start, found.end, found.node, found.node[found.line],
                                                    found.start[found.line], found.line)):
                        part.append(column)
            start, end, node, line, line_start, at = (np.concatenate(p) for p in parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), pa.array(start), pa.array(end),
                 pa.array(node), pa.array(line, mask=at < 0), pa.array(line_start, mask=at < 0)],
                ["doc", "start", "end", "node", "line", "line_start"])

    return rows.mapInArrow(scan, "doc long, start long, end long, node long, line long, line_start long")


def _sets(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """(node, n, shingles, sketch, signature) of the nodes in ``asked``."""
    shared = rows.sparkSession.sparkContext.broadcast(key_map(asked, "node"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=TEXT_BYTES):
            sets: dict[int, np.ndarray] = {}
            for text in batch.column(1).to_pylist():
                found = Paragraphs(text or b"")
                for k in np.flatnonzero(wanted(shared.value, found.node)).tolist():
                    if int(found.node[k]) not in sets:
                        sets[int(found.node[k])] = found.shingle_set(k)
            both = [marks(s, PERCENT) for s in sets.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sets), pa.int64()), pa.array([len(s) for s in sets.values()], pa.int64()),
                 pa.array([s.tobytes() for s in sets.values()], pa.binary()), pa.array([b[0] for b in both], pa.binary()),
                 pa.array([b[1] for b in both], pa.binary())], ["node", "n", "shingles", "sketch", "signature"])

    found = rows.mapInArrow(scan, "node long, n long, shingles binary, sketch binary, signature binary")
    return found.join(asked, "node", "left_semi").dropDuplicates(["node"])


def _bands(rows: DataFrame) -> DataFrame:
    """(value, node, n): the bands of every set that may be similar to another."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=TEXT_BYTES):
            values, nodes, sizes = [np.zeros((0, BANDS), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for text in batch.column(1).to_pylist():
                found = Paragraphs(text or b"")
                banded = found.n >= BANDED
                if banded.any():
                    values.append(found.bands()[banded])
                    nodes.append(found.node[banded])
                    sizes.append(found.n[banded])
            node, once = np.unique(np.concatenate(nodes), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values)[once].ravel()), pa.array(np.repeat(node, BANDS)),
                                              pa.array(np.repeat(np.concatenate(sizes)[once], BANDS))], ["value", "node", "n"])

    return rows.mapInArrow(scan, "value long, node long, n long")


def find_repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, end, component_id, removed): every paragraph that occurs again.

    ``start`` and ``end`` are byte positions in the text's UTF-8.  Of each
    component the first whole line of the smallest document stays, or the first
    piece if it has no whole line; the others are ``removed``.  Pieces count
    only in lines that stay, so what stays of a component is never removed with
    the line around it.  Repetitions within a document count.  ``component_id``
    is the id of the document with the paragraph that stays, which may have
    several components.  Null texts and short lines have no paragraphs.  Ids
    are integers; rows with the same id are parts of one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    places = _places(rows).checkpoint()
    bands = _bands(rows).select("value", F.col("node").alias("before"), "node", "n", F.lit(0).cast("long").alias("place"))
    lists = meeting_lists(bands, PERCENT).checkpoint()
    sets = _sets(rows, lists.select("node").distinct()).checkpoint()
    labels = linked_sets(lists, sets.drop("shingles"),
                         lambda asked: sets.select("node", "shingles").join(asked, "node", "left_semi"), PERCENT)
    sizes = places.groupBy("node").agg(F.count(F.lit(1)).alias("n")).join(labels, "node", "left")
    sizes = sizes.withColumn("label", F.coalesce("label", "node"))
    again = sizes.groupBy("label").agg(F.sum("n").alias("n")).filter("n > 1").select("label")
    members = sizes.select("node", "label").join(again, "label").checkpoint()
    found = places.join(members, "node").drop("node").checkpoint()

    place = F.struct("doc", "start")
    lines = found.filter("line is null").select("doc", "start", "end", "label")
    first_lines = lines.groupBy("label").agg(F.min(place).alias("kept"))
    around = members.join(first_lines, "label").select(F.col("node").alias("line"), F.col("label").alias("line_label"), "kept")
    line_stays = F.col("kept").isNull() | F.struct("doc", F.col("line_start").alias("start")).eqNullSafe(F.col("kept"))
    pieces = (found.filter("line is not null").join(around, "line", "left")
                   .filter(line_stays & ~F.col("label").eqNullSafe(F.col("line_label"))).select("doc", "start", "end", "label"))
    counted = lines.withColumn("whole", F.lit(True)).unionByName(pieces.withColumn("whole", F.lit(False))).checkpoint()
    groups = counted.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(~F.col("whole"), "doc", "start")).alias("kept"))
    groups = groups.filter("n > 1").select("label", F.col("kept.doc").alias("kept_doc"), F.col("kept.start").alias("kept_start"),
                                           (~F.col("kept.col1")).alias("kept_whole"))
    stays = (F.col("doc").eqNullSafe(F.col("kept_doc")) & (F.col("start") == F.col("kept_start")) & (F.col("whole") == F.col("kept_whole")))
    return counted.join(groups, "label").select(F.col("doc").alias(id_col), "start", "end", F.col("kept_doc").alias("component_id"),
                                                (~stays).alias("removed"))
