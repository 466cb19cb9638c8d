"""Learned operators on held-out made-up texts; toxic words here are invented."""

import random

import numpy as np

from huurlens.llm.language import identify_languages, learn_profiles
from huurlens.llm.quality import quality_report, text_rules
from huurlens.llm.toxicity import toxicity_report

SYLLABLES = {"aa": ["ba", "lo", "mi", "te"], "bb": ["schu", "kei", "ung", "ver"], "cc": ["ção", "é", "que", "ñi"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_language(documents):
    rng = random.Random(1)
    rows = [(i, text(rng, lang := rng.choice(list(SYLLABLES)), 30), lang) for i in range(200)]
    names, profiles = learn_profiles(documents([*rows[:120], (900, None, "aa"), (901, "x", None)]))
    assert names == ["aa", "bb", "cc"]
    odd = [(500, None), (501, ""), (502, "12 !?"), (503, "𐐀𐐁 " * 9), (504, "ba" * 50_000)]
    got = {r.doc_id: r for r in identify_languages(documents(rows[120:] + odd), names, profiles).collect()}
    assert all(got[d].lang_pred == lang for d, _, lang in rows[120:])
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[d].lang_pred for d in (500, 501, 502)] == ["und"] * 3 and got[503].lang_pred in names
    none, empty = learn_profiles(documents([]))
    assert {r.lang_pred for r in identify_languages(documents(rows[:3]), none, empty).collect()} == {"und"}


def test_toxic_sentences_are_found_from_document_labels(spark, documents):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(1600):
        parts = [text(rng, "aa", rng.randrange(3, 9)) for _ in range(rng.randrange(2, 12))]
        if toxic := i % 4 == 0:
            parts[rng.randrange(len(parts))] += " " + rng.choice(["zork", "grumf"])
        docs.append((i, ". ".join(parts) + "."))
        labels.append((i, int(toxic)))
    docs += [(9000, None), (9001, ""), (0, docs[0][1])]
    labels = spark.createDataFrame([*labels[:1200], (777, None), (None, 1)], "doc_id long, toxic int")
    rows = [r for r in toxicity_report(documents(docs), labels).collect() if r.doc_id >= 1200]
    toxic = [r for r in rows if r.doc_id < 9000 and r.doc_id % 4 == 0]
    assert sum(r.predicted for r in toxic) > 0.95 * len(toxic)
    assert all({"zork", "grumf"} & set(r.worst.split()) for r in toxic)
    assert not any(r.predicted for r in rows if r not in toxic)
    none = spark.createDataFrame([], labels.schema)
    assert {r.predicted for r in toxicity_report(documents(docs[:5]), none).collect()} == {0}


def test_length_alone_makes_no_text_toxic(spark, documents):
    rng = random.Random(4)
    docs = [(i, ". ".join(text(rng, "aa", 6) for _ in range(5)) + (" zork" if i % 4 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    lines = [text(rng, "aa", 6) for _ in range(20_000)]
    long = [(1000, "\n".join(lines)), (1001, "\n".join([*lines[:9000], lines[0] + " zork", *lines[9000:]]))]
    got = {r.doc_id: r for r in toxicity_report(documents(docs + long), labels).collect()}
    assert got[1000].predicted == 0
    assert got[1001].predicted == 1 and got[1001].worst == lines[0] + " zork"


def plain_rules(value):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in (value or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in value or ""), repeated, len(covered)


def test_trusted_documents_are_found_without_moving_texts(spark, documents):
    labels = spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int")
    rows = [(i, chr(0x10000 + i) * 8) for i in range(50)]  # each text has its own character
    few = quality_report(documents(rows), labels, trusted=10)
    assert few.where("score > -0.1").count() == 10  # the others are unlike what was learnt
    assert quality_report(documents(rows), labels).where("score > -0.1").count() == 50


def test_quality(spark, documents):
    rng = random.Random(3)
    pieces = ["a", "b", "é", "#", "\n", "\n", "a b c", " ", "\x1f", "\xa0", "\r"]
    for _ in range(300):
        value = " ".join(rng.choices(pieces, k=rng.randrange(0, 30)))
        assert text_rules(value) == plain_rules(value)
    good = [(i, text(rng, "aa", 200)) for i in range(60)]
    bad = [(100 + i, " | ".join(text(rng, "aa", 1).upper() + "###" for _ in range(200))) for i in range(30)]
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(10)], "doc_id long, quality int")
    rows = quality_report(documents([*good, *bad, (500, None), (501, ""), (502, "x " * 300)]), labels).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(60))
    assert np.isfinite([r.score for r in rows]).all()
    assert quality_report(documents([]), labels).count() == 0
