"""SimHash fingerprints and groups against a comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from huurlens.llm.simhash import fingerprint, keep_first, link_shard, near_duplicates


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius=4):
    """Smallest id reachable over fingerprints at most ``radius`` bits apart."""
    group = {d: d for d, _ in values}
    changed = True
    while changed:
        changed = False
        for d, p in values:
            low = min(group[e] for e, q in values if (p ^ q).bit_count() <= radius)
            changed |= low < group[d]
            group[d] = min(group[d], low)
    return group


def test_groups_match_all_pairs(documents):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ÀB"]
    docs = []
    for i in range(0, 260, 4):
        words = rng.choices(vocabulary, k=rng.choice([2, 5, 150, 300]))
        docs.append((i, " ".join(words)))
        for j in range(1, 4):  # near copies
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs.append((i + j, "\t".join(words).upper() if j == 1 else " ".join(words)))
    docs += [(900, None), (901, ""), (902, " \n"), (903, "a b"), (904, "A  b"), (905, "x " * 40_000), (5, docs[5][1])]
    frame = documents(docs).withColumn("print", F.lit(1)).withColumn("node", F.lit("x"))
    values = [(d, plain_fingerprint(t)) for d, t in docs]
    want = plain_groups(values)
    got = near_duplicates(frame).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted((d, f"{p:016x}", want[d]) for d, p in values)
    kept = keep_first(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for g in want.values()})


def test_tree_links_every_close_pair():
    rng = random.Random(7)
    prints = [0]
    while len(prints) < 600:
        value = rng.choice(prints)
        for _ in range(rng.randrange(1, 9)):
            value ^= 1 << rng.randrange(64)
        prints.append(value)
    group = {i: i for i in range(600)}
    for a, b in link_shard(prints, list(range(600))):
        assert (prints[a] ^ prints[b]).bit_count() <= 4
        old, new = group[b], group[a]
        group = {i: new if g == old else g for i, g in group.items()}
    want = plain_groups(list(enumerate(prints)))
    assert len(set(group.values())) == len(set(want.values()))


def test_empty_table_and_bounds(documents):
    assert near_duplicates(documents([])).count() == 0
    assert fingerprint(None) == 0
    with pytest.raises(ValueError):
        near_duplicates(documents([]), radius=5)
