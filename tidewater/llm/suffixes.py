"""Removal of long byte strings that occur more than once in a corpus.

Every start of a ``length``-byte string is judged: the string's bytes go if the
same string also starts anywhere else.  Prefix polynomial hashes give the hash
of any substring in constant time, and starts are compared through them:

1. The smallest hash of ``KEY`` bytes inside a string is its *anchor*.  Equal
   strings have equal anchors at equal places, so only strings around the same
   anchor need to meet.  The strings of neighbouring starts mostly share their
   anchor; together they are a *block*.
2. Blocks whose whole text occurs again are repeated in all their starts.
3. The other blocks of an anchor that occurs again meet in one group, where
   their starts are sorted by the hashes of their strings, and neighbours with
   equal hashes are verified byte by byte.
4. An anchor with very many blocks, such as one at the edge of a passage that
   is common in the corpus, would make a group too large for one task.  Its
   strings are counted one by one instead, by 128-bit digests of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tidewater.llm.batches import MAP_BITS, SLICE_BYTES, key_map, text_slices, whole_groups

LENGTH = 200
KEY = 40

# Blocks around one anchor that are compared in one task.
GROUP_BLOCKS = 1024

# Strings that are verified at once.
VERIFIED = 1 << 16

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class PolynomialHashes:
    """Hashes of all substrings of a given size, for texts of any length."""

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(1, np.uint64)

    def __call__(self, text: np.ndarray, size: int) -> np.ndarray:
        if len(self.power) <= len(text):
            steps = np.ones(2 * len(text) + 1, np.uint64)
            steps[1:] = BASE
            self.power = np.multiply.accumulate(steps)
            steps[1:] = INVERSE
            self.inverse = np.multiply.accumulate(steps)
        prefix = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.power[:len(text)], out=prefix[1:])
        values = (prefix[size:] - prefix[:-size]) * self.inverse[:len(text) - size + 1]
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return values ^ (values >> np.uint64(29))


def lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest of the ``width`` values from each place on."""
    best, place, reach = values, np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        later = best[step:] < best[:-step]
        best = np.where(later, best[step:], best[:-step])
        place = np.where(later, place[step:], place[:-step])
        reach += step
    return place


def blocks_of(text: bytes, hashes: PolynomialHashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, count): runs of starts whose strings share their anchor."""
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none, none, none
    keys = hashes(np.frombuffer(text, np.uint8), KEY)
    place = lowest_ahead(keys, length - KEY + 1)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return keys[place[first]].view(np.int64), first, np.diff(np.concatenate((first, [len(place)])))


def _whole(text: bytes, first: int, count: int, length: int) -> int:
    return xxhash.xxh64_intdigest(text[first:first + count + length - 1]) - (1 << 63)


def _occurrences(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, block, doc, first, count) of every block."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PolynomialHashes()
        for batch in text_slices(batches):
            parts = [[np.zeros(0, np.int64)] for _ in range(5)]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                anchor, first, count = blocks_of(text, hashes, length)
                block = np.array([_whole(text, a, n, length) for a, n in zip(first.tolist(), count.tolist())], np.int64)
                for part, column in zip(parts, (anchor, block, np.full(len(first), doc), first, count)):
                    part.append(column)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p)) for p in parts],
                                             ["anchor", "block", "doc", "first", "count"])

    return texts.mapInArrow(scan, "anchor long, block long, doc long, first long, count long")


def _blocks_around(texts: DataFrame, anchors: np.ndarray, length: int) -> DataFrame:
    """(anchor, doc, first, text) of the blocks whose anchors are in a bit map."""
    shared = texts.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, wanted = PolynomialHashes(), set(), np.unpackbits(shared.value).astype(bool)
        for batch in text_slices(batches):
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                anchor, first, count = blocks_of(text, hashes, length)
                for i in np.flatnonzero(wanted[anchor % MAP_BITS]).tolist():
                    a, n = int(first[i]), int(count[i])
                    block = _whole(text, a, n, length)
                    if block not in seen:  # a block's copies add nothing to the comparison
                        seen.add(block)
                        found.append((int(anchor[i]), doc, a, text[a:a + n + length - 1]))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                             ["anchor", "doc", "first", "text"])

    return texts.mapInArrow(scan, "anchor long, doc long, first long, text binary")


def _counted_one_by_one(blocks: DataFrame, length: int) -> DataFrame:
    """(doc, first, count): repeated starts of ``blocks``, however many share an anchor."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 3, SLICE_BYTES // 64):
            texts = batch.column(3).to_pylist()
            counts = np.array([len(t) - length + 1 for t in texts])
            row = np.repeat(np.arange(len(texts)), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            digests = b"".join(xxhash.xxh3_128_digest(t[k:k + length]) for t, n in zip(texts, counts.tolist()) for k in range(n))
            halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column(1).to_numpy()[row]), pa.array(batch.column(2).to_numpy()[row] + at),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["doc", "first", "high", "low"])

    # The blocks are read twice, and finding them takes a scan of all texts.
    starts = blocks.checkpoint().mapInArrow(digest, "doc long, first long, high long, low long")
    # Spark can split the rows of a very common string only if both sides of the join are shuffled as they are.
    again = starts.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n").checkpoint()
    return starts.join(again, ["high", "low"]).select("doc", "first", F.lit(1).cast("long").alias("count"))


def _compared_in_groups(blocks: DataFrame, length: int) -> DataFrame:
    """(doc, first, count): repeated starts of ``blocks``, all of an anchor in one task."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PolynomialHashes()
        for table in whole_groups(batches, ["anchor"]):
            anchor, doc, first = (table[c].to_numpy() for c in ("anchor", "doc", "first"))
            parts = table["text"].to_pylist()
            joined = np.frombuffer(b"".join(parts), np.uint8)
            sizes = np.array([len(p) for p in parts])
            begin = np.cumsum(sizes) - sizes
            counts = sizes - length + 1
            row = np.repeat(np.arange(len(parts)), counts)
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begin[row]
            key = hashes(joined, length)[at] ^ anchor.view(np.uint64)[row]
            order = np.argsort(key, kind="stable")
            same = np.flatnonzero(key[order][1:] == key[order][:-1])
            repeated = np.zeros(len(at), bool)
            strings = np.lib.stride_tricks.sliding_window_view(joined, length)
            for i in range(0, len(same), VERIFIED):
                one, two = order[same[i:i + VERIFIED]], order[same[i:i + VERIFIED] + 1]
                equal = (strings[at[one]] == strings[at[two]]).all(1)
                repeated[one[equal]] = repeated[two[equal]] = True
            edge = np.diff(repeated.astype(np.int8), prepend=0)
            new_row = np.diff(row, prepend=-1) != 0
            starts = np.flatnonzero(repeated & (new_row | (edge == 1)))
            ends = np.flatnonzero(repeated & np.concatenate(((new_row | ~repeated)[1:], [True]))) + 1
            where = row[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[where]), pa.array(first[where] + at[starts] - begin[where]), pa.array(ends - starts)],
                ["doc", "first", "count"])

    return (blocks.repartition("anchor").sortWithinPartitions("anchor")
                  .mapInArrow(compare, "doc long, first long, count long"))


def _partly_repeated(texts: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """(doc, first, count): repeated starts within blocks that share only their
    anchor with others.  ``anchors`` has (anchor, n), n being the number of its blocks."""
    many = key_map(anchors.filter(F.col("n") > GROUP_BLOCKS), "anchor")
    # An anchor in both maps is counted one by one, so that no large group slips through.
    few = key_map(anchors.filter(F.col("n") <= GROUP_BLOCKS), "anchor") & ~many
    found = _compared_in_groups(_blocks_around(texts, few, length), length)
    return found.unionByName(_counted_one_by_one(_blocks_around(texts, many, length), length)) if many.any() else found


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, kept, spans) for every document.

    ``spans`` are the maximal removed byte ranges (start, end) of the text in
    UTF-8, ``kept`` the other bytes.  Strings are judged on the input; those of
    the same document and overlapping ones count, and matches never cross
    documents.  Null and shorter texts lose nothing.  Repeated rows are copies
    of each other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("id", "text"))
    texts = rows.select("doc", "text").filter(F.octet_length("text") >= length)
    found = _occurrences(texts, length)
    blocks = found.groupBy("anchor", "block").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    again = blocks.filter("n > 1").select("anchor", "block")
    whole = found.join(again, ["anchor", "block"]).select("doc", "first", "count")
    mixed = blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("blocks"), F.min("n").alias("least"), F.sum("n").alias("n"))
    mixed = mixed.filter("blocks > 1 and least = 1")
    starts = whole.unionByName(_partly_repeated(texts, mixed, length))
    starts = starts.groupBy("doc").agg(F.collect_list(F.struct("first", "count")).alias("starts"))
    joined = rows.join(starts, "doc", "left").select("id", "text", "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            kept, spans = [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                cover = np.zeros(len(text) + 1, np.int64)
                for run in runs or ():
                    cover[run["first"]] += 1
                    cover[run["first"] + run["count"] + length - 1] -= 1
                gone = np.cumsum(cover) > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0)).tolist()
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["id", "n_bytes", "kept", "spans"])

    kind = joined.schema[0].dataType.simpleString()
    return (joined.mapInArrow(cut, f"id {kind}, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
                  .withColumnRenamed("id", id_col))
