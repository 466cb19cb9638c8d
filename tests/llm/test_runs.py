import random

import numpy as np
from pyspark.sql import functions as F

from huurlens.llm.runs import collapse_runs, periodic_runs, strongest_run


def plain_runs(words, least_words, least_times):
    """Try every period at every word; the first that gives a stretch is its smallest."""
    found, n = {}, len(words)
    for period in range(1, n // least_times + 1):
        i = 0
        while i + period < n:
            if words[i] == words[i + period]:
                start = i
                while i + period < n and words[i] == words[i + period]:
                    i += 1
                if i + period - start >= max(least_words, least_times * period):
                    found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping(rng, n, letters):
    words = []
    while len(words) < n:
        words += [rng.randrange(letters) for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 7)
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(1)
    for _ in range(1500):
        words = looping(rng, rng.randrange(1, 60), rng.choice([1, 2, 3, 5]))
        for limits in ((24, 3), (4, 2), (6, 3)):
            assert periodic_runs(np.array(words), *limits) == plain_runs(words, *limits)
    assert periodic_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_collapsed_texts(documents):
    rng = random.Random(2)
    texts = [" ".join(map(str, looping(rng, rng.randrange(1, 300), 3))) for _ in range(60)]
    rows = [*enumerate(texts), (900, None), (901, " \n"), (902, "a\xa0b " * 40), (902, "a b"), (None, "x " * 30), (903, "y " * 60_000)]
    got = collapse_runs(documents(rows)).withColumn("best", strongest_run(F.col("runs"))).collect()
    assert len(got) == len(rows)
    for row in (r for r in got if r.doc_id in range(60)):
        words = texts[row.doc_id].split()
        runs = plain_runs(words, 24, 3)
        dropped = {i for start, n, period in runs for i in range(start + period, start + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.kept == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (row.best and tuple(row.best)) == min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    odd = {(r.doc_id, r.kept) for r in got if r.doc_id not in range(60)}
    assert odd == {(900, ""), (901, ""), (902, "a\xa0b"), (902, "a b"), (None, "x"), (903, "y")}
