"""Winnowed benchmark matches against a plain scan of every window."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from huurlens.llm.decontaminate import contamination_report, drop_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def expected(docs, items):
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, body in items:
            b = words(body)
            n = min(10, len(b))
            spans = {tuple(b[i : i + n]) for i in range(len(b) - n + 1)} if n else set()
            for i in range(len(w) - n + 1) if n else ():
                if tuple(w[i : i + n]) in spans:
                    hit.update(range(i, i + n))
                    found.add(item)
        ids = sorted(str(i) for i in found if i is not None)
        out[doc] = (len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))
    return out


def test_matches_a_plain_scan(spark, documents):
    rng = random.Random(3)
    vocabulary = ["la", "Été", "x9", "the", "of", "Ñu", "b", "c", "d"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 11, 25])))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "one"), (None, "zz " * 12), (3, " ".join(rng.choices(vocabulary, k=30)))]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=rng.randrange(1, 80)))) for i in range(40)]
    docs += [(100 + i, f"Start! {(t or '').upper() if i % 2 else t} end one-two") for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "zz " * 3000), (203, "é"), (204, "...")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    # columns of the caller whose names the operator uses itself
    frame = documents(docs).withColumn("words", F.lit(1)).withColumn("doc", F.lit("x"))
    got = {r.doc_id: tuple(r)[1:] for r in contamination_report(frame, bench).collect()}
    want = expected(docs, items)
    assert got == want
    kept = drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, w in want.items() if not w[4]}


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(documents([]), bench).count() == 0
    rows = contamination_report(documents([(1, "a b"), (1, "a b")]), bench).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False)] * 2
