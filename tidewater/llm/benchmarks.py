"""Benchmark decontamination: passages of test items inside training documents.

The test items' words form one generalised suffix automaton.  A document's
words pass through it while the longest match that ends at each word
is tracked; wherever it reaches a window of an item, the window's words are
hit.  A window is ``window`` consecutive words of an item; an item with fewer
words is one window of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.llm.batches import text_slices

WINDOW = 10

# Item words per automaton (about 100 MB in each Python worker).  More items
# than that take several passes, each with an automaton of this size.
AUTOMATON_WORDS = 200_000

# Words are runs of digits, a-z (after folding A-Z) and everything that is not ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))

HITS = "array<struct<first:int,last:int>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.length, self.link = [0], [-1]
        self.next: list[dict[int, int]] = [{}]
        coded = [(item, [self.word_ids.setdefault(w, len(self.word_ids)) for w in words])
                 for item, words in items if words]
        for _, words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.shortest = min([window, *(len(w) for _, w in coded)])
        self.full: dict[int, set[str]] = {}  # by the state that holds a whole window
        short: dict[int, list[tuple[int, str]]] = {}
        for item, words in coded:
            for state, length in self._walk(words):
                if length >= window:
                    self.full.setdefault(self._suffix(state, window), set()).add(item)
            if len(words) < window:
                short.setdefault(self._suffix(state, len(words)), []).append((len(words), item))
        self.short: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = (*short.get(state, ()), *self.short[self.link[state]])
        self.whole = [self._suffix(s, window) if self.length[s] >= window else -1 for s in range(len(self.next))]

    def _state(self, length: int, link: int, out: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(out)
        return len(self.next) - 1

    def _split(self, p: int, w: int) -> int:
        """The state of exactly p's longest string and w."""
        q = self.next[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w)
        return new

    def _suffix(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of this state's strings."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _walk(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest match that ends at each word."""
        state = length = 0
        for w in words:
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.next[state]:
                state, length = self.next[state][w], length + 1
            yield state, length

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal hit runs (first and last word) and the items whose windows occur.

        Only runs of words that all occur in items, long enough for the
        shortest window, can hold a match.
        """
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if len(words) < self.shortest or not self.word_ids:
            return runs, items
        get = self.word_ids.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        gaps = np.concatenate(([-1], np.flatnonzero(ids < 0), [len(ids)]))
        for g in np.flatnonzero(np.diff(gaps) > self.shortest):
            start = int(gaps[g]) + 1
            for at, (state, length) in enumerate(self._walk(ids[start:gaps[g + 1]].tolist()), start):
                longest = 0
                if length >= self.window:
                    longest = self.window
                    items |= self.full[self.whole[state]]
                for size, item in self.short[state]:
                    if size <= length:
                        longest = max(longest, size)
                        items.add(item)
                if longest:
                    first = at - longest + 1
                    while runs and runs[-1][1] >= first - 1:
                        first = min(first, runs.pop()[0])
                    runs.append((first, at))
        return runs, items


def _merged(old: list[dict] | None, new: list[tuple[int, int]]) -> list[dict[str, int]]:
    runs: list[dict[str, int]] = []
    for first, last in sorted([*((r["first"], r["last"]) for r in old or ()), *new]):
        if runs and first <= runs[-1]["last"] + 1:
            runs[-1]["last"] = max(last, runs[-1]["last"])
        else:
            runs.append({"first": first, "last": last})
    return runs


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """(id, text, n_words, hits, items) for every document.

    ``hits`` are the maximal runs of hit words (0-based first and last word),
    ``items`` the ids, as strings, of the items whose windows occur.  Null and
    empty texts have no words; items without words are ignored and repeated
    items count once.  Documents stay where they are read; the items are
    broadcast in blocks of at most ``automaton_words`` words (or one item).
    """
    spark = docs.sparkSession
    known = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                         F.col(text_col).cast("binary").alias("text")).filter("text is not null").distinct()
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (6 * automaton_words)))
    result = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as {HITS})").alias("hits"),
                         F.expr("cast(array() as array<string>)").alias("items"))
    schema = result.schema
    for block in range(blocks):
        rows = known.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        automaton = spark.sparkContext.broadcast(
            ItemAutomaton(sorted((r.item, words_of(bytes(r.text))) for r in rows), window))

        def scan(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            search = automaton.value.hits
            for batch in text_slices(batches):
                counts, hits, found = [], [], []
                texts = batch.column(1).cast(pa.binary()).to_pylist()
                for text, old, before in zip(texts, batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                    words = words_of(text)
                    runs, names = search(words)
                    counts.append(len(words))
                    hits.append(_merged(old, runs) if old or runs else [])
                    found.append(sorted({*before, *names}) if before or names else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                     pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                     pa.array(found, pa.list_(pa.string()))], ["id", "text", "n_words", "hits", "items"])

        result = result.mapInArrow(scan, schema)
    return result.withColumnsRenamed({"id": id_col, "text": text_col})


def hit_words(hits: str | Column = "hits") -> Column:
    """How many words the runs in a ``hits`` column cover."""
    runs = F.col(hits) if isinstance(hits, str) else hits
    return F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)


def cut_passages(text: str, hits: list[tuple[int, int]]) -> str:
    """``text`` without the words of the given runs and what stands between them."""
    raw = text.encode()
    plain = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 32
    starts = np.flatnonzero(np.diff(plain.astype(np.int8), prepend=0) == 1)
    ends = np.flatnonzero(np.diff(plain.astype(np.int8), append=0) == -1) + 1
    kept, at = [], 0
    for first, last in hits:
        kept.append(raw[at:starts[first]])
        at = int(ends[last])
    return b"".join([*kept, raw[at:]]).decode("utf-8", "replace")


def remove_passages(docs: DataFrame, items: DataFrame, max_run: int = 0, max_coverage: float = 0.0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text) without benchmark passages.

    Runs of more than ``max_run`` hit words are cut out of the text.  A
    document of whose words more than ``max_coverage`` are hit is dropped
    whole, which with the default of 0 is every contaminated document.
    """
    found = find_passages(docs, items, id_col=id_col, text_col=text_col)
    kept = found.filter(hit_words() <= F.lit(max_coverage) * F.col("n_words"))
    if max_coverage <= 0:
        return kept.select(id_col, text_col)
    kind = found.schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [cut_passages(t, [(r["first"], r["last"]) for r in runs if r["last"] - r["first"] >= max_run])
                     if runs else t for t, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return (kept.select(id_col, text_col, "hits").mapInArrow(cut, f"id {kind}, text string")
                .withColumnsRenamed({"id": id_col, "text": text_col}))
