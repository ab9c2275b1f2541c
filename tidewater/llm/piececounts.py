"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton enumerates the vocabulary pieces that end at each
character.  Dynamic programming keeps, for each end, only the best score and
the number of pieces on the way there.  Among equal scores the longest last
piece wins, as in the unigram model of the ``tokenizers`` library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidewater.llm.batches import text_slices, texts_of

BLANK = "▁"  # stands for a blank inside pieces
UNKNOWN_PENALTY = 10.0

# Words a task remembers before it starts afresh.
KNOWN_WORDS = 500_000


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces with their scores; ``byte_fallback`` spells unknown characters
    as one piece per UTF-8 byte, otherwise a run of them is one unknown piece."""

    scores: dict[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceVocabulary:
        """The text pieces of a sentencepiece model file with their stored scores."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
        return cls(scores, any(model.is_byte(i) for i in ids))


class PieceCounter:
    """Counts the pieces of texts; remembers the counts of words."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback
        # Where no piece continues over a blank, the best path of a text is
        # made of the best paths of its words.
        crossing = any(BLANK in piece.lstrip(BLANK) for piece in vocabulary.scores)
        self.word = re.compile(".+" if crossing else f"{BLANK}*[^{BLANK}]+|{BLANK}+", re.DOTALL)
        self.known: dict[str, int] = {}

    def best_path(self, word: str) -> int:
        """Number of pieces on the best path through ``word``."""
        score, count, is_unknown = [0.0], [0], [False]
        best, pieces, single = None, 0, False
        # The matches come by their ends, the longest first, which wins ties.
        for end, (length, value) in chain(self.automaton.iter(word), ((len(word), (1, 0.0)),)):
            while len(score) <= end:  # all matches that end here are known
                unknown = score[-1] + self.unknown
                if not single and (best is None or unknown > best):
                    new = len(word[len(score) - 1].encode()) if self.byte_fallback else int(not is_unknown[-1])
                    best, pieces = unknown, count[-1] + new
                    is_unknown.append(True)
                else:
                    is_unknown.append(False)
                score.append(best)
                count.append(pieces)
                best, single = None, False
            start = end + 1 - length
            if best is None or score[start] + value > best:
                best, pieces = score[start] + value, count[start] + 1
            if length == 1:
                single = True
        return count[len(word)]

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        total, known = 0, self.known
        for word in self.word.findall(BLANK + text.replace(" ", BLANK)):
            n = known.get(word)
            if n is None:
                n = self.best_path(word)
                if len(word) < 100:
                    known[word] = n
            total += n
        return total


def count_pieces(docs: DataFrame, vocabulary: PieceVocabulary, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_chars, n_tokens) of every whole text.

    A blank is put before each text that is not empty.  Null and empty texts
    have no tokens.  Rows are counted where they are read; other columns are
    not carried.  The vocabulary is a file of fixed size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(docs[id_col], docs[text_col].cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in text_slices(batches):
            texts = texts_of(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array(map(counter.count, texts), pa.int64())], ["id", "n_chars", "n_tokens"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_chars long, n_tokens long").withColumnRenamed("id", id_col)


def default_pieces() -> PieceVocabulary:
    """The pieces of the sentencepiece file in the folder that TOKENIZER_DIR names."""
    return PieceVocabulary.from_sentencepiece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
