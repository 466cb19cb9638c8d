"""Document quality: plain text rules, then a likelihood ratio between trusted and raw text.

Hashed character n-grams are counted over trusted documents (labelled good) and over the whole
corpus.  A document's score is its mean log-ratio per n-gram; text whose n-grams are common in
the corpus but not in trusted documents, such as markup or shouting, falls below the threshold.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huurlens.llm.texts import bounded_sample, map_batches

BUCKETS = 1 << 16
GRAM = 4  # bytes in an n-gram
THRESHOLD = -0.4  # mean log-ratio below which a document is dropped
TRUSTED = 20_000  # labelled good documents that trusted text is learnt from, at most
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"


def text_rules(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated 3-word windows."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, done = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, done)
                done = i + 3
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def gram_buckets(text: str | None) -> np.ndarray:
    """The bucket of every run of ``GRAM`` bytes in the text, white space made uniform."""
    codes = np.frombuffer(b" ".join((text or "").encode("utf-8", "replace").split()), np.uint8).astype(np.uint32)
    if len(codes) < GRAM:
        return np.empty(0, np.int64)
    packed = codes[: 1 - GRAM].copy()
    for k in range(1, GRAM):
        packed = (packed << np.uint32(8)) | codes[k : len(codes) - GRAM + 1 + k]
    return ((packed * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def count_grams(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all the documents; tasks send sums, not texts."""

    def count(batch: pa.RecordBatch) -> dict:
        total = np.zeros(BUCKETS, np.int64)
        for text in batch.column("text"):
            total += np.bincount(gram_buckets(text.as_py()), minlength=BUCKETS)
        used = np.flatnonzero(total)
        return {"bucket": used, "n": total[used]}

    sums = np.zeros(BUCKETS)
    for row in map_batches(docs.select("text"), count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sums[row.bucket] = row.n
    return sums


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket, both multinomials smoothed towards the raw one."""
    total = max(raw.sum(), 1.0)
    base = (raw + 1) / (total + BUCKETS)
    weight = max(trusted.sum(), 1.0) * 1e-3 + 1
    return (np.log((trusted + weight * base) / (trusted.sum() + weight)) - np.log(base)).astype(np.float32)


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, trusted: int = TRUSTED) -> DataFrame:
    """Each document's rule counts, its ``score`` and whether it is ``kept``.

    Under 50 words, or with over half its words in repeated windows, a document fails the
    rules.  Otherwise its score decides.  Without labelled good documents every score is 0.
    Trusted text is that of at most ``trusted`` good documents, few enough to find them without
    moving any text; the raw counts cover every document.
    """
    good = bounded_sample(labels.where("quality = 1").select("doc_id").distinct(), trusted)
    known = count_grams(docs.join(good, "doc_id", "left_semi"))
    ratios = log_ratios(known, count_grams(docs)) if known.any() else np.zeros(BUCKETS, np.float32)

    def judge(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        words, chars, symbols, lines, repeated = map(np.array, zip(*map(text_rules, texts)))
        scores = np.array([ratios[g].mean() if len(g := gram_buckets(t)) else 0.0 for t in texts])
        failed = (words < 50) | (100 * repeated > 50 * words)
        return {"doc_id": batch.column("doc_id"), "n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines,
                "n_repeat_words": repeated, "base_failed": failed, "kept": ~failed & (scores >= threshold), "score": scores}

    return map_batches(docs.select("doc_id", "text"), judge, "doc_id long, n_words long, word_chars long, n_symbols long, "
                       "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double")
