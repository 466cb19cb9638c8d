"""Periodic runs of words: a phrase, menu or table row said over and over.

The words of many texts are sorted into one enhanced suffix array.  A run ends in a square, two
equal stretches side by side, whose halves part right after it.  So the suffixes at both halves
lie in different children of the LCP interval whose depth is the period.  Each suffix of the
smaller children is tested for a partner one depth further or back, which finds every such
square; rotated to the left as far as it holds, it becomes the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huurlens.llm.texts import map_batches, utf8_words

LEAST_WORDS = 24  # words in a run
LEAST_TIMES = 3  # periods in a run
STRETCH = 1 << 18  # words that are sorted together, unless one text has more
TESTS = 1 << 20  # suffixes tested at a time
RUN = "struct<start: long, length: long, period: long>"


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the place of each, and how many words each has in common with the one before it.

    Ranks by the first word are refined to ranks by 2, 4, 8 ... words, for suffixes that still tie.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    parted = np.ones(n + 1, bool)  # whether a suffix differs from the one before it so far
    parted[1:n] = codes[order[1:]] != codes[order[:-1]]
    depth = np.zeros(n + 1, np.int8)  # the refinement that parted them
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(parted[:n], np.arange(n), 0))
    ranks = [rank]
    while len(tied := np.flatnonzero(~(parted[:n] & parted[1:]))):
        at = order[tied]
        key = rank[at] * (n + 1) + rank[at + (1 << len(ranks) - 1)] + 1
        by = np.argsort(key)
        at, key = at[by], key[by]
        new = np.append(True, key[1:] != key[:-1])
        order[tied] = at
        depth[tied[new & ~parted[tied]]] = len(ranks)
        parted[tied[new]] = True
        rank = rank.copy()
        rank[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        ranks.append(rank)
    common = np.zeros(n + 1, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        pairs = np.flatnonzero(depth > level)
        have = common[pairs]
        same = ranks[level][order[pairs - 1] + have] == ranks[level][order[pairs] + have]
        common[pairs] += same << level
    common[[0, n]] = -1
    return order, rank[:n], common


def interval_children(common: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``inner``, where the children that meet there begin and end.

    Least values over 1, 2, 4 ... places tell in few steps how far ``common`` stays as deep.
    """
    widest = int(np.diff(np.flatnonzero(common < 1)).max(initial=1)).bit_length()
    pad = np.full(1 << widest, -1)
    least = [np.concatenate([pad, common, pad])]
    for level in range(widest - 1):
        least.append(np.minimum(least[-1][: -(1 << level)], least[-1][1 << level :]))
    depth, first, last = common[inner], inner + len(pad), inner + len(pad) + 1
    for level in range(widest - 1, -1, -1):
        first = first - ((least[level][first - (1 << level)] >= depth) << level)
        last = last + ((least[level][last] > depth) << level)
    return first - 1 - len(pad), last - len(pad)


def branching_squares(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and period of all squares whose halves are followed by different words."""
    order, place, common = suffix_array(codes)
    inner = np.flatnonzero(common > 0)
    if not len(inner):
        return
    first, last = interval_children(common, inner)
    left = inner - first <= last - inner  # whether the left child is the smaller one
    begin, size = np.where(left, first, inner), np.where(left, inner - first, last - inner)
    other, end = np.where(left, inner, first), np.where(left, last, inner)
    done = np.cumsum(size)
    for cut in np.split(np.arange(len(inner)), np.searchsorted(done, np.arange(TESTS, done[-1], TESTS))):
        member = np.repeat(cut, size[cut])
        suffix = order[np.arange(len(member)) - np.repeat(np.cumsum(size[cut]) - size[cut], size[cut]) + begin[member]]
        period = common[inner[member]]
        for partner in (suffix + period, suffix - period):
            there = place[np.clip(partner, 0, len(codes) - 1)]
            hit = (partner >= 0) & (partner < len(codes)) & (there >= other[member]) & (there < end[member])
            yield np.minimum(suffix, partner)[hit], period[hit]


def rotate_left(codes: np.ndarray, start: int, period: int) -> int:
    """The first word from which on the text repeats with ``period`` up to ``start``."""
    size = 64
    while start:
        low = max(0, start - size)
        differs = np.flatnonzero(codes[low:start] != codes[low + period : start + period])
        if len(differs):
            return low + int(differs[-1]) + 1
        start, size = low, 2 * size
    return start


def periodic_runs(codes: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run, by start and period."""
    found: dict[int, list[tuple[int, int]]] = {}
    ends: list[np.ndarray] = []
    for start, period in branching_squares(codes):
        more = np.maximum(least_words - 2 * period, (least_times - 2) * period)  # words that a run has before its last square
        far = start - more
        start, period, more, far = (x[far >= 0] for x in (start, period, more, far))
        near = start - np.minimum(more, 1)
        hit = (codes[near] == codes[near + period]) & (codes[far] == codes[far + period])
        ends.append(np.stack([start[hit] + 2 * period[hit], period[hit], far[hit]]))
    if not ends:
        return []
    squares = np.concatenate(ends, axis=1)
    for end, period, far in squares[:, np.lexsort(squares[1::-1])].T.tolist():
        same_end = found.setdefault(end, [])
        if not any(start <= far and period % shorter == 0 for start, shorter in same_end):  # else it is a multiple of a shorter period
            start = rotate_left(codes, end - 2 * period, period)
            if start <= far:
                same_end.append((start, period))
    return sorted((start, end - start, period) for end, runs in found.items() for start, period in runs)


def _stretches(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """Words of the texts, so many texts at a time that their words make a stretch."""
    held, size = [], 0
    for text in texts:
        held.append(utf8_words(text))
        size += len(held[-1])
        if size >= STRETCH:
            yield held
            held, size = [], 0
    if held:
        yield held


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``kept``, the text with each run said once.

    A run has ``least_words`` and ``least_times`` its period or more.  Every row of ``docs`` gives
    one row, repeated ids too.  A text without words, or null, has no runs and keeps the empty text.
    """

    def collapse(batch: pa.RecordBatch) -> dict:
        runs, kept = [], []
        for words in _stretches(batch.column("text").to_pylist()):
            sizes = np.array([len(w) for w in words])
            bounds = np.append(0, np.cumsum(sizes))
            known = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
            # words count as different in different texts, so that no run crosses from one to the next
            codes = known.indices.to_numpy().astype(np.int64) + np.repeat(np.arange(len(words)), sizes) * len(known.dictionary)
            own: list[list[tuple[int, int, int]]] = [[] for _ in words]
            for start, length, period in periodic_runs(codes, least_words, least_times):
                text = int(np.searchsorted(bounds, start, "right")) - 1
                own[text].append((start - int(bounds[text]), length, period))
            for text, found in zip(words, own):
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                if found:
                    stay = np.ones(len(text), bool)
                    for start, length, period in found:
                        stay[start + period : start + length] = False
                    text = [w for w, s in zip(text, stay.tolist()) if s]
                kept.append(b" ".join(text).decode("utf-8"))
        return {"doc_id": batch.column("doc_id"), "runs": runs, "kept": kept}

    return map_batches(docs.select("doc_id", "text"), collapse, f"doc_id long, runs array<{RUN}>, kept string")


def strongest_run(runs: Column) -> Column:
    """The run with most periods (ties: first start, then shortest period), null without runs."""

    def compare(a: Column, b: Column) -> Column:
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        return F.sign(F.when(ahead != 0, ahead).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, compare), F.lit(0))
