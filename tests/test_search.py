"""Description search against scores worked out by loops; all texts are made up."""

import math
import random
import re

from huurlens.plans.search import search


def test_search_equals_scores_by_loops(spark):
    rng = random.Random(4)
    vocabulary = ["tuin", "Tuin", "balkon", "één", "een", "m2", "rustig-gelegen", "12", "huis", "de"]
    rows = [(f"u{i % 70}", i, " ".join(rng.choices(vocabulary, k=rng.randrange(25)))) for i in range(100)]
    rows += [("empty", 1, ""), ("null", 1, None), ("tie-b", 1, "balkon tuin"), ("tie-a", 1, "tuin, balkon!")]
    queries = ["Balkon tuin tuin", "één gelegen", "niets", "?!", "Balkon tuin tuin"]

    def split(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    latest = {url: split(text) for url, version, text in sorted(rows, key=lambda r: r[1])}
    mean = sum(map(len, latest.values())) / len(latest)
    want = {}
    for query in queries:
        scores = {}
        for url, said in latest.items():
            for word in set(split(query)) & set(said):
                n, f = sum(word in other for other in latest.values()), said.count(word)
                part = math.log(1 + (len(latest) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 0.3 + 0.9 * len(said) / mean)
                scores[url] = scores.get(url, 0) + part
        for rank, (url, score) in enumerate(sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:5], 1):
            want[query, rank] = url, score
    got = {(r.query, r["rank"]): (r.url, r.score) for r in search(spark.createDataFrame(rows, "url string, version int, text string"), queries, 5).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(math.isclose(got[k][1], want[k][1]) for k in want)


def test_search_in_nothing(spark):
    assert search(spark.createDataFrame([], "url string, version int, text string"), ["tuin"]).isEmpty()
