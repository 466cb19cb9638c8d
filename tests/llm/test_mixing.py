"""Mixing sources: targets, exact use of each source, and an even schedule."""

import random
from collections import Counter

import pytest

from huurlens.llm.mixing import apply_mix, mix_documents, size_documents, slot_schedule, source_targets


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Share by weight, then hand on what the caps cut off until nothing is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > repeats * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in free}
        out |= {s: repeats * sizes[s] for s in full}
        left, free = left - sum(out[s] for s in full), free - full
    return out


@pytest.fixture
def rows():
    rng = random.Random(5)
    made = [(i, " ".join("w" * rng.choice([1, 1, 1, 40])), "en", rng.choice(["a", "a", "a", "b", "Z", "é", None])) for i in range(300)]
    return made + [(900, "b " * 5000, "en", "b"), (901, None, "en", "a"), (902, "", "en", "empty"), (7, "x y", "en", "a"), (7, "x y", "en", "a")]


def test_targets_and_words_taken(documents, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    want = plain_targets(sizes)
    for block in (7, 4096):
        got = mix_documents(size_documents(documents(rows)), block=block).collect()
        assert len(got) == len(rows)
        taken = Counter()
        for r in got:
            assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
            assert 0 <= r.taken <= 2 * r.size
            taken[r.source] += r.taken
        assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)


def test_every_stretch_of_the_mix_is_balanced(spark):
    sized = spark.createDataFrame([("a", 30000), ("b", 50000), ("c", 40000)], "source string, size long")
    targets = source_targets(sized)
    share = {r.source: r.target for r in targets.collect()}
    slots = [r.source for r in slot_schedule(targets, 10).orderBy("slot").collect()]
    total = sum(share.values())
    for start in range(0, len(slots) - 1000, 1000):
        part = Counter(slots[start : start + 1000])
        assert all(abs(part[s] - 1000 * share[s] / total) < 8 for s in share)


def test_mixed_texts(documents, rows):
    docs = documents(rows)
    taken = Counter()
    for r in mix_documents(size_documents(docs)).collect():
        taken[r.doc_id] += r.taken
    mixed = apply_mix(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert words == Counter({d: n for d, n in taken.items() if n})


def test_written_texts_follow_the_schedule(documents):
    rng = random.Random(8)
    docs = documents([(i, "w " * rng.randrange(100, 900), "en", "abc"[i % 3]) for i in range(900)])
    share = Counter()
    for r in mix_documents(size_documents(docs), block=512).collect():
        share[r.source] += r.taken
    words = [r.source for r in apply_mix(docs, block=512).collect() for _ in range(len(r.text.split()) // 10)]
    for start in range(0, len(words) - 10_000, 10_000):
        part = Counter(words[start : start + 10_000])
        assert all(abs(part[s] / 10_000 - share[s] / sum(share.values())) < 0.05 for s in share)


def test_empty_table(documents):
    assert mix_documents(size_documents(documents([]))).count() == 0
    assert apply_mix(documents([(1, None), (2, " ")])).count() == 0
