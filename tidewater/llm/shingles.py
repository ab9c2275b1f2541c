"""Hashes of words and of word shingles, for whole batches of texts at once.

Words stand between ASCII white space; A-Z count as a-z.  Equal words have
equal hashes in every task and run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)
# Base of the polynomial that hashes a word's bytes, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes hashed at once; a longer word is hashed whole.
PART = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTERS = mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) * STEP + STEP)
POWERS, INVERSES = _powers(BASE, PART), _powers(INVERSE, PART)


def find_words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of every word in ``data``, where a text begins at each
    of ``edges`` but the last."""
    blank = BLANK[data]
    inner = edges[(edges > 0) & (edges < len(data))]
    before, after = np.append(True, blank[:-1])[:len(data)], np.append(blank[1:], True)[:len(data)]
    before[inner] = True
    after[inner - 1] = True
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PART, "right")))
        size = ends[to - 1] - low
        powers, inverses = (POWERS, INVERSES) if size <= PART else (_powers(BASE, size), _powers(INVERSE, 1))
        sums = np.append(np.uint64(0), np.cumsum(LETTERS[data[low:low + size]] * powers[:size], dtype=np.uint64))
        first = starts[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[first]) * inverses[first]
        at = to
    return starts, ends, mixed(hashes)


class TextWords:
    """The word hashes of a batch of texts; those of text i are
    ``hashes[first[i]:first[i + 1]]``.  Null texts have none."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]] if data else np.zeros(0, np.uint8)
        starts, _, self.hashes = find_words(data, edges - edges[0])
        self.first = np.searchsorted(starts, edges - edges[0])

    def runs(self, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, edges, short): where each run of ``words`` words begins, the
        first run of each text, and which texts are one shorter run."""
        sizes = np.diff(self.first)
        short = (sizes > 0) & (sizes < words)
        counts = np.where(short, 1, np.maximum(sizes - words + 1, 0))
        edges = np.append(0, np.cumsum(counts))
        return np.arange(edges[-1]) + np.repeat(self.first[:-1] - edges[:-1], counts), edges, short

    def shingles(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, edges) of each run of ``words`` words; a text with fewer words is one run."""
        place, edges, short = self.runs(words)
        found = np.zeros(len(self.hashes), np.uint64)
        full = max(len(found) - words + 1, 0)
        found[:full] = combined([self.hashes[k:full + k] for k in range(words)], full)
        for text in np.flatnonzero(short):
            start, end = self.first[text:text + 2]
            found[start] = combined([self.hashes[k:k + 1] for k in range(start, end)], 1)[0]
        return found[place], edges


def combined(parts: list[np.ndarray], size: int) -> np.ndarray:
    """Hash of words that follow each other, one array for each place."""
    found = np.full(size, len(parts), np.uint64)
    for part in parts:
        found = found * STEP + part
    return mixed(found)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; none without words."""
    found, edges = TextWords(texts).shingles(words)
    return [distinct(found[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def node_of(shingles: np.ndarray) -> int:
    """Names a set: equal sets have equal nodes."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)
