"""Byte-level BPE encoding and decoding of whole document texts.

Each task keeps the pieces it has already encoded.  The new pieces of a slice
of documents are merged together: an index maps every symbol pair to all of
its positions, the lowest active rank is applied to all positions of its pair
from left to right, and only the lists of the neighbouring pairs change.

The result is that of the ``tokenizers`` library for the same vocabulary file
without truncation, padding or added special tokens.  A special token's own
text inside a document becomes that token, as in the library.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidewater.llm.batches import text_slices, texts_of

# The published split pattern of this family of vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces whose pairs share one index; few enough to stay in the processor's cache.
MERGED_AT_ONCE = 1024

# In place of a symbol: the end of a piece, which no pair crosses, and a merged right half.
END, USED = -1, -2

# Pieces a task remembers before it starts afresh (about 100 MB).
KNOWN_PIECES = 500_000

# Bytes of texts that are cut into pieces at once; the pieces take many times as much.
CUT_AT_ONCE = 1 << 20


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class BytePairVocabulary:
    """Merges, ids and token bytes read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = spec.get("added_tokens") or []
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("only byte-level vocabularies without a prefix space are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that absorb their surroundings are not supported")
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        of_letter = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in added}
        self.first_ids = [ids[c] for c in letters]
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(of_letter[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.merges = []
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.append((ids[left], ids[right], ids[left + right]))


class PairMerger:
    """Encodes sets of pieces with an index from symbol pairs to positions."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.first_ids = vocabulary.first_ids
        self.merges = vocabulary.merges
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(self.merges)}

    def encode(self, pieces: Iterable[bytes]) -> list[bytes]:
        """Each piece's token ids as little-endian unsigned 32-bit integers."""
        symbols: list[int] = []
        for piece in pieces:
            symbols.extend(map(self.first_ids.__getitem__, piece))
            symbols.append(END)
        rank, merges = self.rank.get, self.merges
        size = len(symbols)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        positions: dict[int, list[int]] = {}
        for i, r in enumerate(map(rank, zip(symbols, symbols[1:]))):
            if r is not None:
                positions.setdefault(r, []).append(i)
        active = list(positions)
        heapq.heapify(active)
        while active:
            r = heapq.heappop(active)
            left, right, merged = merges[r]
            found = positions.pop(r)
            found.sort()
            for i in found:
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue  # a merge to its left has used one of the two
                symbols[i], symbols[j] = merged, USED
                k = after[i] = after[j]
                before[k] = i
                new = rank((merged, symbols[k]))
                if new is not None:
                    if new in positions:
                        positions[new].append(i)
                    else:
                        positions[new] = [i]
                        heapq.heappush(active, new)
                k = before[i]
                if k >= 0 and (new := rank((symbols[k], merged))) is not None:
                    if new in positions:
                        positions[new].append(k)
                    else:
                        positions[new] = [k]
                        heapq.heappush(active, new)
        left_over = np.array(symbols, np.int64)
        left_over = left_over[left_over != USED]
        ends = np.flatnonzero(left_over == END)
        ids = left_over.astype("<u4").tobytes()
        starts = np.concatenate(([0], ends[:-1] + 1)) * 4
        return [ids[a:b] for a, b in zip(starts.tolist(), (ends * 4).tolist())]


class DocumentEncoder:
    """Encodes texts, remembering the ids of the pieces between single blanks.

    A blank between two other characters always starts a new piece of the
    split pattern, so texts without longer runs of white space can be cut
    there and each cut looked up whole.
    """

    def __init__(self, vocabulary: BytePairVocabulary):
        self.merger = PairMerger(vocabulary)
        self.split = regex.compile(SPLIT)
        self.run = re.compile(r"\s\s|^\s|\s$")
        self.special = vocabulary.special
        self.special_at = re.compile("|".join(
            f"({re.escape(t)})" for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def _cuts(self, text: str) -> list[str]:
        if self.run.search(text):
            return self.split.findall(text)
        head, *rest = text.split(" ")
        return [head, *[f" {r}" for r in rest]]

    def _learn(self, cuts: set[str]) -> None:
        known = self.known
        pieces = {cut: self.split.findall(cut) for cut in cuts}
        words = list({w for parts in pieces.values() for w in parts if w not in known})
        for start in range(0, len(words), MERGED_AT_ONCE):
            some = words[start:start + MERGED_AT_ONCE]
            known.update(zip(some, self.merger.encode(map(str.encode, some))))
        known.update((cut, b"".join(map(known.__getitem__, parts)))
                     for cut, parts in pieces.items() if len(parts) > 1)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit token ids of each text."""
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        parts: list[list[str | int]] = []
        new: set[str] = set()
        for text in texts:
            cuts: list = []
            at = 0
            for found in self.special_at.finditer(text):
                cuts += [*(self._cuts(text[at:found.start()]) if found.start() > at else ()),
                         self.special[found[0]]]
                at = found.end()
            if at < len(text):
                cuts += self._cuts(text[at:] if at else text)
            new.update(c for c in cuts if c not in self.known)
            parts.append(cuts)
        ids = {c for c in new if isinstance(c, int)}
        self._learn(new - ids)
        self.known.update((i, pack("<I", i)) for i in ids)
        return [b"".join(map(self.known.__getitem__, cuts)) for cuts in parts]


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, token_ids) with the ids of the whole text as little-endian unsigned
    32-bit integers.

    Null and empty texts have no tokens.  Rows are encoded where they are read,
    one by one as to their result, so repeated rows and ids stay as they are;
    other columns are not carried.  The vocabulary is a file of fixed size.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(BytePairVocabulary(tokenizer_file))
    rows = docs.select(docs[id_col], docs[text_col].cast("string"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(vocabulary.value)
        for batch in text_slices(batches, limit=CUT_AT_ONCE):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(encoder.encode(texts_of(batch)), pa.binary())], ["id", "token_ids"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` as (id, token_ids, text): the text that the token ids spell.

    Bytes that are no valid UTF-8 become replacement characters; null ids
    give the empty text.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(BytePairVocabulary(tokenizer_file))
    rows = encoded.select(encoded[id_col], encoded[ids_col])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = vocabulary.value.token_bytes.__getitem__
        for batch in text_slices(batches):
            texts = [b"".join(map(spelled, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "token_ids", "text"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, token_ids binary, text string").withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
