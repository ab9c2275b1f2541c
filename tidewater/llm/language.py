"""Language identification with string kernels.

Two texts are similar when they contain the same letter n-grams of one to
three characters (presence, not counts, so long texts do not outweigh short
ones).  A bounded number of labelled texts become landmarks; the kernel with
them (Nyström) gives each text its features, and one ridge regression per
language learns from a bounded labelled sample.  Because everything after
the n-gram presence is linear, the trained model is one matrix from n-grams to
languages, and a batch of texts is scored by one matrix product per n-gram
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidewater.llm.batches import text_slices, texts_of

UNKNOWN = "und"

# Hash buckets for n-grams of one, two and three characters.
BUCKETS = (1 << 10, 1 << 13, 1 << 15)
OFFSETS = np.cumsum((0, *BUCKETS))

# Labelled texts to learn from, and landmarks among them, for each language.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-2

# Texts whose presence rows are held at once.
ROWS = 64
# Buckets whose weights are computed at once.
COLUMNS = 1 << 10


class NgramPresence:
    """Which n-gram buckets occur in texts, as rows of 0 and 1."""

    def __init__(self) -> None:
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Presence matrix of the lower-cased texts, and which of them have letters."""
        joined = "\0".join(t.lower().replace("\0", " ") for t in texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        row = np.cumsum(codes == 0, dtype=np.int64)
        is_letter = self.letter[codes]
        codes = np.where(is_letter, codes, 32).astype(np.uint64)
        # One blank stands for any run of other characters.
        kept = is_letter | np.concatenate(([True], is_letter[:-1])) if len(codes) else is_letter
        codes, row = codes[kept], row[kept]
        has_letters = np.zeros(len(texts), bool)
        has_letters[row[codes != 32]] = True
        present = np.zeros((len(texts), int(OFFSETS[-1])), np.uint8)
        flat, gram = present.reshape(-1), np.zeros(len(codes), np.uint64)
        for n, size in enumerate(BUCKETS):
            gram = gram[:len(codes) - n] * np.uint64(0x9E3779B97F4A7C15) + codes[n:]
            mixed = (gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            bucket = (mixed >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)
            inside = row[:len(gram)] == row[n:]
            flat[(row[:len(gram)] * present.shape[1] + int(OFFSETS[n]) + bucket)[inside]] = 1
        return present, has_letters


def _normalised(grams: np.ndarray) -> np.ndarray:
    """Packed presence rows, unpacked and scaled so that a text's kernel with itself is 1."""
    rows = np.unpackbits(grams, axis=1).astype(np.float32)
    for start, end in zip(OFFSETS, OFFSETS[1:]):
        part = rows[:, start:end]
        part /= np.sqrt(np.maximum(part.sum(1, keepdims=True), 1) * len(BUCKETS))
    return rows


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram buckets x languages

    @classmethod
    def fit(cls, grams: np.ndarray, languages: list[str],
            landmarks: int = LANDMARKS_PER_LANGUAGE, ridge: float = RIDGE) -> LanguageModel:
        """Learn from texts' packed presence rows and their languages."""
        names = sorted(set(languages))
        if not names:
            return cls([], np.zeros((int(OFFSETS[-1]), 0), np.float32))
        label = np.array([names.index(x) for x in languages])
        chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(names))])
        marks = _normalised(grams[chosen])
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        kept = values > 1e-6 * values[-1]
        project = vectors[:, kept] / np.sqrt(values[kept])
        # Only the landmarks are unpacked as a whole.
        features = np.concatenate([_normalised(grams[k:k + ROWS]) @ marks.T for k in range(0, len(grams), ROWS)]) @ project
        target = (label[:, None] == np.arange(len(names))).astype(np.float64)
        # Each language weighs the same, however many of its texts the sample has.
        weight = 1 / np.maximum(target.sum(0), 1)[label][:, None]
        solved = np.linalg.solve(features.T @ (weight * features) + ridge * np.eye(features.shape[1]) / len(names),
                                 features.T @ (weight * target))
        weights = [marks[:, k:k + COLUMNS].T @ (project @ solved) for k in range(0, marks.shape[1], COLUMNS)]
        return cls(names, np.concatenate(weights).astype(np.float32))

    def predict(self, present: np.ndarray) -> np.ndarray:
        """Response of each language's regression, texts x languages."""
        total = np.zeros((len(present), len(self.languages)), np.float32)
        for start, end in zip(OFFSETS, OFFSETS[1:]):
            part = present[:, start:end].astype(np.float32)
            total += (part @ self.weights[start:end]) / np.sqrt(np.maximum(part.sum(1, keepdims=True), 1) * len(BUCKETS))
        return total


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on at most ``per_language`` texts of each language.

    The sample is chosen by a hash of the id, before any text is read.  Rows
    without a text, a label or an id are not learned from.  Texts stay in their
    tasks, whatever their length; only which n-grams they have is collected.
    """
    ids = labelled.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = ids.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language).select("id").distinct()
    texts = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    sample = texts.dropna().join(F.broadcast(chosen), "id", "left_semi").select(F.col("id").cast("string"), "text", "label")

    def presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence = None
        for batch in text_slices(batches):
            presence = presence or NgramPresence()
            texts = texts_of(batch)
            grams = [row.tobytes() for start in range(0, len(texts), ROWS)
                     for row in np.packbits(presence(texts[start:start + ROWS])[0], axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(grams, pa.binary())], ["id", "label", "grams"])

    rows = sample.mapInArrow(presence_rows, "id string, label string, grams binary").collect()
    rows.sort(key=lambda r: (r.label, r.id, r.grams))
    grams = np.frombuffer(b"".join(r.grams for r in rows), np.uint8).reshape(len(rows), int(OFFSETS[-1]) // 8)
    return LanguageModel.fit(grams, [r.label for r in rows])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every whole text.

    ``score`` is the best language's response within 0 and 1.  Null texts and
    texts without letters, or any text under a model without languages, are
    ``und`` with score 0.  Ties go to the alphabetically first language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(docs[id_col], docs[text_col].cast("string"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence, trained = NgramPresence(), shared.value
        names = [*trained.languages, UNKNOWN]
        for batch in text_slices(batches):
            texts = texts_of(batch)
            best, scores = [], []
            for start in range(0, len(texts), ROWS):
                present, has_letters = presence(texts[start:start + ROWS])
                response = trained.predict(present)
                known = has_letters & bool(trained.languages)
                top = response.argmax(1) if trained.languages else np.zeros(len(known), int)
                best += [names[k] if ok else UNKNOWN for k, ok in zip(top, known)]
                value = response.max(1, initial=0).clip(0, 1)
                scores += np.where(known, value, 0).astype(float).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                             ["id", "lang_pred", "score"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
