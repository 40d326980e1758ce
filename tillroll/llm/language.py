"""Language identification with a string kernel.

Two texts are alike by the character n-grams of one to three letters that both contain
(a blended-spectrum presence kernel). A few texts of each language serve as Nyström
landmarks, and kernel ridge regression learns each language against the rest. A batch of
documents is scored with two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_words import LOWER, slices, utf8
from tillroll.llm.shared import labelled_sample, with_package

UNKNOWN = "und"
# One symbol for all that isn't a letter in ASCII, 26 letters, and each byte beyond ASCII.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_BASE = 155
_CODES = _BASE + _BASE**2 + _BASE**3


@dataclass(frozen=True)
class LanguageModel:
    """N-grams of the landmarks, which landmark has which, and weights for each language."""

    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    languages: tuple[str, ...]


def gram_codes(body: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for every n-gram of one to three symbols, and the row that it is in."""
    start, end = int(bounds[0]), int(bounds[-1])
    symbols = _SYMBOL[LOWER[body[start:end]]]
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    codes, rows, first, own = [symbols], [row], 0, symbols
    for n in (2, 3):
        first = first * _BASE + _BASE
        own = own[:-1] * _BASE + symbols[n - 1 :]
        inside = row[: len(own)] == row[n - 1 :]
        codes.append((own + first)[inside])
        rows.append(row[: len(own)][inside])
    return np.concatenate(codes), np.concatenate(rows)


def _presence(body: np.ndarray, bounds: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
    """Which of the known n-grams each row has, scaled to length one."""
    codes, rows = gram_codes(body, bounds)
    at = place[codes]
    has = np.zeros((len(bounds) - 1) * width, np.float32)
    known = at >= 0
    has[rows[known].astype(np.int64) * width + at[known]] = 1
    has = has.reshape(-1, width)
    return has / np.sqrt(np.maximum(has.sum(axis=1, keepdims=True), 1))


def _places(grams: np.ndarray) -> np.ndarray:
    place = np.full(_CODES, -1, np.int32)
    place[grams] = np.arange(len(grams))
    return place


def train(texts: list[str], languages: list[str], per_language: int = 50, ridge: float = 1e-3) -> LanguageModel:
    """A model of ``texts``, the first ``per_language`` of each language being landmarks."""
    names, labels = np.unique(np.array(languages), return_inverse=True)
    if not len(names):
        return LanguageModel(np.zeros(1, np.int64), np.zeros((1, 1), np.float32), np.zeros((1, 0), np.float32), ())
    chosen = np.concatenate([np.flatnonzero(labels == k)[:per_language] for k in range(len(names))])
    body, bounds = utf8(pa.array([texts[i] for i in chosen], pa.string()))
    grams = np.unique(gram_codes(body, bounds)[0])
    place, width = _places(grams), len(grams)
    marks = _presence(body, bounds, place, width)
    body, bounds = utf8(pa.array(texts, pa.string()))
    kernel = np.concatenate([_presence(body, bounds[a : b + 1], place, width) @ marks.T for a, b in slices(bounds, 1_000_000, 256)]).astype(float)
    # Nyström features of the sample, from the landmarks' own kernel.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values.max(initial=1e-12)
    turn = vectors[:, kept] / np.sqrt(values[kept])
    seen = kernel @ turn
    wanted = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Every language weighs the same, however many texts it has.
    share = (1 / np.bincount(labels))[labels][:, None] / len(names)
    found = np.linalg.solve(seen.T @ (seen * share) + ridge * np.eye(seen.shape[1]), seen.T @ (wanted * share))
    return LanguageModel(grams, marks, (turn @ found).astype(np.float32), tuple(map(str, names)))


def sample_and_train(
    docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = 300
) -> LanguageModel:
    """A model from at most ``per_language`` texts of each language that ``docs`` names."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null")
    chosen = labelled_sample(rows.select("key", "language"), "language", "key", per_language).select(F.col("key").alias("of")).distinct()
    found = rows.join(F.broadcast(chosen), F.col("key") == F.col("of")).select("key", "language", "text").collect()
    found = sorted((r for r in found if r["language"] is not None), key=lambda r: (r["key"], r["text"]))
    return train([r["text"] for r in found], [r["language"] for r in found])


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    Whole texts are read. A null text, or one without a letter of any script, is ``und``
    with score 0. Equal scores go to the language first in the alphabet. Repeated rows get
    a row each; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        place, width = _places(own.grams), len(own.grams)
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in batches:
            body, bounds = utf8(batch.column(1))
            worded = np.array(batch.column(2).to_pylist(), bool)
            best, sure = np.full(len(worded), len(names) - 1), np.zeros(len(worded))
            for a, b in slices(bounds, 1_000_000, 256) if len(names) > 1 else ():
                margins = (_presence(body, bounds[a : b + 1], place, width) @ own.landmarks.T) @ own.weights
                best[a:b], sure[a:b] = margins.argmax(axis=1), (np.clip(margins.max(axis=1), -1, 1) + 1) / 2
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.where(worded, names[best], UNKNOWN), pa.string()),
                    pa.array(np.where(worded, sure, 0.0), pa.float64()),
                ],
                ["key", "lang_pred", "score"],
            )

    rows = docs.select(
        F.col(key).cast("long").alias("key"),
        F.col(text).alias("text"),
        F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("worded"),
    )
    return with_package(rows).mapInArrow(identify, "key long, lang_pred string, score double").withColumnRenamed("key", key)
