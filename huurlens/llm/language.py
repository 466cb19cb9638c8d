"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  An n-gram's vector binds (multiplies) those of its
letters, each rotated by its place, so order counts.  A text is the sum of its n-gram vectors, a
language the sum of its texts' directions; a text gets the language at the smallest angle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huurlens.llm.texts import map_batches

SIZE = 1024  # length of a vector
LETTERS = 128  # letter classes; 0 separates words, 1-26 are a-z, others share the rest by code point
SAMPLE = 2_000  # documents of each language to learn from
TEXTS = 32  # texts that are multiplied together
GRAMS = 4096  # n-grams whose vectors exist at a time


def _letter_classes() -> np.ndarray:
    """The class of every code point in the basic plane; letters beyond it are classed by ``text_codes``."""
    classes = np.zeros(1 << 16, np.uint8)
    letters = np.array([c for c in range(1 << 16) if chr(c).isalpha()])
    classes[letters] = 27 + letters * 40503 % (1 << 16) * (LETTERS - 27) // (1 << 16)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return classes


CLASSES = _letter_classes()
_places = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (LETTERS, SIZE))
ROTATED = [np.roll(_places, shift, axis=1) for shift in (2, 1, 0)]


def text_codes(text: str | None) -> np.ndarray:
    """Codes of a text's trigrams; a word's first and last letters are paired with a separator."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    far = points >= 1 << 16
    letters = CLASSES[np.where(far, 0, points)].astype(np.int32)
    if far.any():
        letters[far] = [27 + int(p) % (LETTERS - 27) if chr(p).isalpha() else 0 for p in points[far]]
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)]  # one separator in a row
    if len(letters) < 3:
        return np.empty(0, np.int32)
    return (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The direction of each text: its summed n-gram vectors at length 1, or zeros if it has no letter."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for start in range(0, len(texts), TEXTS):
        codes = [text_codes(t) for t in texts[start : start + TEXTS]]
        owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        grams, place = np.unique(np.concatenate(codes), return_inverse=True)
        counts = np.bincount(owner * len(grams) + place, minlength=len(codes) * len(grams)).reshape(len(codes), -1).astype(np.float32)
        for low in range(0, len(grams), GRAMS):
            g = grams[low : low + GRAMS]
            bound = ROTATED[0][g // LETTERS**2] * ROTATED[1][g // LETTERS % LETTERS] * ROTATED[2][g % LETTERS]
            out[start : start + len(codes)] += counts[:, low : low + GRAMS] @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_profiles(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Language names and their prototypes, from at most ``sample`` documents of each language.

    Rows without a language or text are left out.  Tasks add vectors up, so only one row per
    task and language reaches the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang is not null").select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    chosen = F.broadcast(chosen.where(F.col("place") <= sample).select(F.col("doc_id").alias("chosen_id")))
    texts = docs.where("lang is not null and text is not null").join(chosen, F.col("doc_id") == F.col("chosen_id"), "left_semi")

    def add(batch: pa.RecordBatch) -> dict:
        langs, index = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
        sums = np.zeros((len(langs), SIZE))
        np.add.at(sums, index, text_vectors(batch.column("text").to_pylist()))
        return {"lang": list(langs), "total": [s.tobytes() for s in sums]}

    totals: dict[str, np.ndarray] = {}
    for row in map_batches(texts.select("lang", "text"), add, "lang string, total binary").collect():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.total)
    names = sorted(totals)
    profiles = np.array([totals[n] / max(np.linalg.norm(totals[n]), 1e-9) for n in names], np.float32).reshape(-1, SIZE)
    return names, profiles


def identify_languages(docs: DataFrame, names: list[str], profiles: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the cosine with that language's prototype.

    Texts that are null or have no letter are ``und`` with score 0, as is every text when no
    language was learnt.
    """

    def predict(batch: pa.RecordBatch) -> dict:
        vectors = text_vectors(batch.column("text").to_pylist())
        cosines = vectors @ profiles.T if names else np.zeros((len(vectors), 1))
        best = cosines.argmax(1)
        known = vectors.any(1) & bool(names)
        return {"doc_id": batch.column("doc_id"), "lang_pred": [names[b] if k else "und" for b, k in zip(best, known)],
                "score": np.where(known, np.clip(cosines.max(1), 0, 1), 0).astype(float)}

    return map_batches(docs.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double")
