import hashlib
import random

from pyspark.sql import functions as F

from huurlens.llm.manifest import FIELDS, fold_proof, leaf_digest, proof_digest, prove_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The top over some digests and, for each, what stands beside it at every height."""
    beside, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for leaf in under[j]:
                    beside[leaf].append("".join(nodes[k] for k in run if k != j))
        nodes, under = [digest(*[nodes[k] for k in run]) for run in runs], [[x for k in run for x in under[k]] for run in runs]
    return nodes[0], beside


def test_proofs_equal_a_plain_tree(documents):
    rng = random.Random(3)
    sizes = {"a": 300, "b": 17, "é": 16, None: 1, "": 2, **{f"s{i:02}": 1 for i in range(14)}}
    sources = [source for source, n in sizes.items() for _ in range(n)]
    rng.shuffle(sources)
    rows = [(i, f"Text {i}" if rng.random() < 0.8 else None, "en", source) for i, source in enumerate(sources)]
    docs = documents(rows).withColumn("place", F.lit("a column of the same name"))
    leaves = docs.select("doc_id", "source", leaf_digest(*FIELDS).alias("leaf"), leaf_digest(*FIELDS[:-1], F.lower("text")).alias("received"))
    got = {r.doc_id: r for r in prove_rows(leaves).select(
        "*", proof_digest(F.col("steps")).alias("proof"), fold_proof(F.col("leaf"), F.col("steps")).alias("same"),
        fold_proof(F.col("received"), F.col("steps")).alias("changed")).collect()}
    assert len(got) == len(rows)
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: [r for r in rows if r[3] == s] for s in order}
    trees = {s: climb([plain_leaf(i, s, "en", len(t or ""), t) for i, t, _, _ in own[s]]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    for source, top in zip(order, above):
        for (doc_id, text, _, _), beside in zip(own[source], trees[source][1]):
            row = got[doc_id]
            assert (row.subroot, row.root, row.same) == (trees[source][0], root, root)
            assert row.proof == digest(*beside, *top)
            assert (row.changed == root) == (text is None)


def test_odd_tables(documents):
    def prove(rows):
        return prove_rows(documents(rows).select("doc_id", "source", leaf_digest(*FIELDS).alias("leaf"))).collect()

    assert prove([]) == []
    alone = prove([(1, "a")])[0]
    assert alone.leaf == alone.subroot == alone.root and alone.steps == []
    repeated = prove([(1, "a"), (1, "a"), (1, "b"), (None, None)])
    assert len(repeated) == 4 and len({r.root for r in repeated}) == 1
