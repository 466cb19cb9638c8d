"""Toxic documents by multiple-instance learning: labels mark documents, the model scores sentences.

A document is toxic if any sentence is, so its score is the noisy-or of its sentences' scores.
In very long texts the small chances of harmless sentences would add up to a toxic document, so
there they are scaled down; the worst sentence counts in full at any length.
The gradient of that reaches mostly the sentences that explain a toxic label, which is how
offending sentences are found without being labelled.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huurlens.llm.texts import bounded_sample, map_batches

BUCKETS = 1 << 20
SAMPLE = 2_500  # documents of each label to learn from
EPOCHS = 120
BIAS = -9.0  # log-odds of a sentence without telling words; a thousand of them still make no toxic document
LONG = 100  # sentences from which a text's length no longer adds to its score
STEMS = (4, 5, 6, 7)  # letters of the beginnings that inflected forms share
SPARSITY = 1e-4  # pull of rare or useless weights towards zero
TOXIC = 0.7  # score from which a document is toxic
SENTENCE = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")
STRETCH = 1 << 20  # words of the training texts that are summed at a time
CACHE = 500_000  # words whose weight a task remembers


def word_features(word: str) -> list[int]:
    """Buckets of a word: itself and its beginnings, so that inflected forms share weight."""
    from xxhash import xxh32_intdigest

    parts = [word + "\n", *(word[:n] for n in STEMS if len(word) > n)]
    return [xxh32_intdigest(p.encode("utf-8", "replace")) % BUCKETS for p in parts]


def sentences(text: str | None) -> list[list[str]]:
    """Lower-case words by sentence; a text without words has no sentences."""
    return [words for part in SENTENCE.split((text or "").lower()) if (words := WORD.findall(part))]


def chance(odds: np.ndarray) -> np.ndarray:
    """Chance for log-odds."""
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def noisy_or(scores: np.ndarray) -> float:
    """Chance that at least one sentence is toxic."""
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def background(n: int | np.ndarray) -> float | np.ndarray:
    """Log-odds to take off each of ``n`` sentences, so that together they weigh no more than ``LONG`` like them."""
    return np.log(np.maximum(n / LONG, 1.0))


def document_score(odds: np.ndarray) -> float:
    """Chance that a text is toxic, from its sentences' log-odds, of which the worst counts in full."""
    scores = chance(odds - background(len(odds)))
    scores[odds.argmax()] = chance(odds.max())
    return noisy_or(scores)


def grouped_sum(groups: np.ndarray, values: np.ndarray, members: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values[members]`` in each of ``n`` groups, a stretch at a time so that little is held."""
    total = np.zeros(n)
    for at in range(0, len(groups), STRETCH):
        total += np.bincount(groups[at : at + STRETCH], values[members[at : at + STRETCH]], n)
    return total


def train(texts: list[str | None], toxic: list[int]) -> tuple[np.ndarray, float]:
    """Weights by bucket and the bias, from document labels alone.

    Full-batch steps with per-weight rates, and soft thresholding that leaves most weights at
    exactly zero.  With one class only, nothing can be learnt: weights stay zero.
    """
    weights, bias = np.zeros(BUCKETS), BIAS
    if len(set(toxic)) < 2:
        return weights, bias
    cache: dict[str, array] = {}
    feats, sent_of, doc_of = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for words in sentences(text):
            for word in set(words):
                found = cache.get(word) or cache.setdefault(word, array("i", word_features(word)))
                feats.extend(found)
                sent_of.extend([len(doc_of)] * len(found))
            doc_of.append(d)
    cache.clear()
    feat, sent, doc, label = np.array(feats), np.array(sent_of), np.array(doc_of), np.array(toxic, bool)
    del feats, sent_of
    telling = np.bincount(feat[label[doc][sent]], minlength=BUCKETS) >= 3  # other features can't explain toxic documents
    keep, used = telling[feat], np.flatnonzero(telling)
    feat, sent = (np.cumsum(telling, dtype=np.int32) - 1)[feat[keep]], sent[keep]
    w, seen = np.zeros(len(used)), np.full(len(used), 1e-6)
    balance = 1 / len(label)
    start = bias - background(np.bincount(doc, minlength=len(label)))
    for _ in range(EPOCHS):
        z = grouped_sum(sent, w, feat, len(doc)) + start[doc]
        p = chance(z)
        any_toxic = -np.expm1(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(label)))
        pull = np.where(label, -(1 - any_toxic) / np.maximum(any_toxic, 1e-9), 1.0) * balance
        slope = grouped_sum(feat, pull[doc] * p, sent, len(used))
        seen += slope**2
        rate = 0.5 / np.sqrt(seen)
        w -= rate * slope
        w = np.sign(w) * np.maximum(np.abs(w) - rate * SPARSITY, 0)
    weights[used] = w
    return weights, bias


def toxicity_report(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Each document's ``score``, ``predicted`` and its ``worst`` sentence with that sentence's score.

    ``labelled`` has ``doc_id`` and ``toxic``; rows without a label are ignored.  At most
    ``sample`` of each label are read for training.  A text without words scores 0.
    """
    known = labelled.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic_label"))
    chosen = F.broadcast(bounded_sample(known.where("toxic_label = 0"), sample).union(bounded_sample(known.where("toxic_label = 1"), sample)))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic_label").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    weights, bias = train([r.text for r in rows], [r.toxic_label for r in rows])
    active = np.flatnonzero(weights)
    active_weights = dict(zip(active.tolist(), weights[active].tolist()))
    memory: dict[str, float] = {}

    def weight(word: str) -> float:
        if len(memory) > CACHE:
            memory.clear()
        return memory.setdefault(word, sum(active_weights.get(f, 0.0) for f in word_features(word)))

    def score(batch: pa.RecordBatch) -> dict:
        scores, worst, peaks = [], [], []
        for text in batch.column("text").to_pylist():
            z, top, at = [], -np.inf, None
            for words in sentences(text):
                total = bias
                for w in set(words):
                    value = memory.get(w)
                    total += weight(w) if value is None else value
                z.append(total)
                if total > top:
                    top, at = total, words
            scores.append(document_score(np.array(z)) if z else 0.0)
            peaks.append(float(chance(top)) if z else 0.0)
            worst.append(" ".join(at) if z else None)
        flags = [int(s >= TOXIC) for s in scores]
        return {"doc_id": batch.column("doc_id"), "score": scores, "predicted": flags, "worst": worst, "worst_score": peaks}

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int, worst string, worst_score double")
