import random

from huurlens.llm.jaccard import similar_documents


def plain_components(rows, shingle, similar):
    """Compare all pairs of documents."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    found = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
                low, high = sorted((found[a], found[b]))
                found = {d: low if c == high else c for d, c in found.items()}
    return {d: (len(sets[d]), found[d]) for d in sets}


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_components_equal_those_of_all_pairs(documents):
    rng = random.Random(4)
    common = [f"w{i}" for i in range(40)]  # n-grams of these are frequent
    texts = []
    for _ in range(12):
        base = [rng.choice(common) if rng.random() < 0.6 else f"rare{rng.randrange(500)}" for _ in range(rng.randrange(4, 300))]
        texts += [edited(rng, base, rng.randrange(0, 6)) for _ in range(rng.choice([1, 3, 25]))]
        texts += [base, base + ["tail"] * rng.randrange(3), [w.upper() for w in base]]
    texts += [["a"], ["A"], ["a", "b"], ["b", "a"], ["a", "b", "c"], ["x"] * 50, ["x"] * 3]
    rows = [(i, " ".join(t)) for i, t in enumerate(rng.sample(texts, len(texts)))]
    rows += [(9001, None), (9002, ""), (9003, " \n"), (9004, "é\xa0É"), (9005, "É\xa0é")]
    for similar in (90, 70):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows), similar=similar).collect()}
        assert got == plain_components(rows, 3, similar)


def test_large_groups_are_cut_without_losing_links(documents):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(edited(rng, base, rng.randrange(0, 5)))) for i in range(150)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows), limit=500).collect()}
    assert got == plain_components(rows, 3, 90)


def test_odd_tables(documents):
    assert similar_documents(documents([])).count() == 0
    twice = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "z")]
    rows = similar_documents(documents(twice)).collect()
    assert sorted((str(r.doc_id), r.component_id or 0) for r in rows) == [("1", 1), ("1", 1), ("None", 0), ("None", 1)]
