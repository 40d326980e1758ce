"""Toxicity by compression distance, with one zstandard dictionary for each kind of text.

A window of text that compresses better with the dictionary of toxic text than with that
of ordinary text is closer to toxic text. Words are short, so a match in a dictionary
would save next to nothing; each word is therefore written as an eight-byte code of its
stem, which costs its full length unless the dictionary holds it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_words import NOT_LETTERS, slices, utf8, word_hashes
from tillroll.llm.shared import labelled_sample, with_package

STEM = 4
WINDOW_WORDS = 32
# Bytes that a window may save by chance.
SLACK = 3
COMMON_STEMS = 6000
# Toxic texts, and share of them, that a stem must be in to mark toxic text.
LEAST_TEXTS, LEAST_SHARE = 3, 0.005
# Levels below 5 index only some places of a dictionary.
LEVEL = 6


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibration of the distance between them."""

    ordinary: bytes
    toxic: bytes
    threshold: float
    scale: float


def _stems(texts: pa.Array) -> Iterator[np.ndarray]:
    body, bounds = utf8(texts)
    for a, b in slices(bounds):
        codes, per_row = word_hashes(body, bounds[a : b + 1], NOT_LETTERS, STEM)
        yield from np.split(codes, np.cumsum(per_row)[:-1])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    made = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    made.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=made, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _distance(stems: np.ndarray, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> float:
    """Bytes a word that the toxic dictionary saves over all windows, beyond chance."""
    saved = 0
    for at in range(0, len(stems), WINDOW_WORDS):
        window = stems[at : at + WINDOW_WORDS].tobytes()
        saved += max(len(ordinary.compress(window)) - len(toxic.compress(window)) - SLACK, 0)
    return saved / max(len(stems), 1)


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Dictionaries of both kinds of text, and the distance that tells them apart best.

    Both hold the stems that most ordinary texts use. The toxic one also holds those that
    enough toxic texts use, and ordinary texts hardly ever.
    """
    stems, labels = list(_stems(pa.array(texts, pa.string()))), np.array(toxic, bool)
    seen = {kind: Counter() for kind in (False, True)}
    for own, label in zip(stems, labels, strict=True):
        seen[bool(label)].update(np.unique(own).tolist())
    # Ties go by the stem itself, so that equal samples give equal dictionaries.
    ranked = {kind: sorted(seen[kind].items(), key=lambda x: (-x[1], x[0])) for kind in seen}
    shared = [stem for stem, _ in ranked[False][:COMMON_STEMS]]
    bad, good = max(int(labels.sum()), 1), max(int((~labels).sum()), 1)
    enough = max(LEAST_TEXTS, LEAST_SHARE * bad)
    own = [s for s, n in ranked[True] if n >= enough and n / bad > 4 * (seen[False][s] + 0.5) / good]
    # A match costs less the nearer it is to the end, where the commonest stems stand.
    tail = np.array(shared[::-1] or [1], np.uint64).tobytes()
    model = ToxicityModel(tail, np.array(own[::-1], np.uint64).tobytes() + tail, 1.0, 1.0)
    if not own:
        return model
    pair = _compressor(model.ordinary), _compressor(model.toxic)
    far = np.array([_distance(s, *pair) for s in stems])
    cuts = np.unique(far)
    cuts = (cuts[1:] + cuts[:-1]) / 2
    if not len(cuts):
        return model
    errors = np.array([((far > c) != labels).mean() for c in cuts])
    best = cuts[errors == errors.min()]
    threshold = float(best[len(best) // 2])
    return ToxicityModel(model.ordinary, model.toxic, threshold, threshold / 4)


def sample_and_train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_label: int = 3000
) -> ToxicityModel:
    """A model from at most ``per_label`` texts of either label (1 is toxic)."""
    known = labels.select(F.col(key).alias("of"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = labelled_sample(known.dropDuplicates(["of"]), "label", "of", per_label)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("key") == F.col("of"))
    found = sorted(rows.select("key", "label", "text").collect(), key=lambda r: (r["key"], r["text"] or ""))
    return train([r["text"] for r in found], [r["label"] for r in found])


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, 0.5 at the threshold) for every row of ``docs``.

    Whole texts are scored. A null, empty or wordless text has distance 0 and so a low
    score. Repeated rows get a row each; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        pair = _compressor(own.ordinary), _compressor(own.toxic)
        for batch in batches:
            far = np.array([_distance(s, *pair) for s in _stems(batch.column(1))])
            sure = 1 / (1 + np.exp(np.clip((own.threshold - far) / own.scale, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sure, pa.float64())], ["key", "score"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return with_package(rows).mapInArrow(score, "key long, score double").withColumnRenamed("key", key)
