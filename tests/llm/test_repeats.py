"""Removal of repeated passages against a plain scan of every window."""

import random

import numpy as np
from pyspark.sql import functions as F

from huurlens.llm.repeats import WINDOW, remove_repeats, rolling, word_hashes


def expected(docs):
    first, out = {}, {}
    split = {d: (t or "").encode().split() for d, t in docs}
    for d in sorted(split):
        for i in range(len(split[d]) - WINDOW + 1):
            first.setdefault(tuple(split[d][i : i + WINDOW]), d)
    for d, words in split.items():
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if first[tuple(words[i : i + WINDOW])] < d:
                gone.update(range(i, i + WINDOW))
        out[d] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_matches_a_plain_scan(documents):
    rng = random.Random(9)
    make = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyzé") + str(rng.randrange(40)) for _ in range(n)]
    passages = [make(n) for n in (49, 50, 51, 75, 120, 400)]
    docs = []
    for i in range(70):
        words = make(rng.randrange(0, 90))
        for _ in range(rng.randrange(0, 4)):
            p = rng.choice(passages)
            low = rng.randrange(0, max(1, len(p) - 48))
            words += p[low:] + make(rng.randrange(0, 30))
        docs.append((i * 3, rng.choice([" ", "\n", "\t "]).join(words)))
    docs += [(1000 + i, docs[i][1]) for i in range(10)] + [(-5, docs[3][1]), (500, None), (501, ""), (502, "x " * 9000), (503, "x " * 60)]
    frame = documents(docs).withColumn("owner", F.lit(1)).withColumn("starts", F.lit("x"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(frame).collect()}
    assert got == expected(docs)
    assert sum(n for _, n, _ in got.values()) > 1000


def test_rolling_hashes_depend_on_words_alone():
    words = [str(i % 60).encode() for i in range(200)]
    for width in (1, 2, 25, 50):
        runs = rolling(word_hashes(words), width)
        assert len(runs) == 201 - width
        assert (runs[:20] == runs[60:80]).all() and len(np.unique(runs[:60])) == 60


def test_repeated_rows_and_empty_table(documents):
    text = " ".join(map(str, range(80)))
    rows = remove_repeats(documents([(4, text), (4, text), (None, text), (9, text)])).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.n_removed) for r in rows if r.doc_id) == [(False, 4, 0), (False, 4, 0), (False, 9, 80)]
    assert remove_repeats(documents([])).count() == 0
