"""Near-duplicates by SimHash fingerprints, searched with BK-trees.

Fingerprints that differ in at most ``RADIUS`` bits are linked.  Of six bit blocks, four
changed bits leave at least two untouched, so fingerprints are sharded by every pair of blocks
and any linked pair meets in some shard.  Each shard is a BK-tree: a node's children are keyed
by their distance to it, and a search follows only the keys within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huurlens.llm.texts import map_batches
from huurlens.operators.components import connected_components

SHINGLE = 4  # words
RADIUS = 4  # bits
BLOCKS = (11, 11, 11, 11, 10, 10)  # widths; two more than RADIUS, for shards of two whole blocks
SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits set in over half of the hashes of all word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes know ASCII case and white space only
    if not words:
        return 0
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.fromiter((xxh64_intdigest(p, SEED) for p in parts), np.uint64, len(parts))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):  # bounds the memory of very long texts
        part = hashes[start : start + 65536].astype("<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def link_shard(prints: list[int], nodes: list[int], radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a shard which are within ``radius``, directly or in steps.

    Every neighbour is searched for, but a link is returned only where it joins two groups.
    """
    links, group = [], list(range(len(prints)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    tree: list[dict[int, int]] = [{}]  # children of each node by distance
    for new in range(1, len(prints)):
        value, stack = prints[new], [0]
        while stack:
            at = stack.pop()
            distance = (value ^ prints[at]).bit_count()
            if distance <= radius and (a := top(at)) != (b := top(new)):
                group[b] = a
                links.append((nodes[at], nodes[new]))
            if children := tree[at]:
                stack += [child for key, child in children.items() if abs(key - distance) <= radius]
        at = 0
        while (below := tree[at].get(distance := (value ^ prints[at]).bit_count())) is not None:
            at = below
        tree[at][distance] = new
        tree.append({})
    return links


def _link_sorted(radius: int):
    """Search shard after shard in rows that arrive sorted by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def search(table: pa.Table) -> pa.RecordBatch:
            pair, part = table["pair"].to_numpy(), table["part"].to_numpy()
            edges = np.flatnonzero((pair[1:] != pair[:-1]) | (part[1:] != part[:-1])) + 1
            starts = np.concatenate([[0], edges])
            sizes = np.diff(np.concatenate([starts, [len(pair)]]))
            prints, nodes, links = table["print"].to_numpy().view(np.uint64), table["node"].to_numpy(), []
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                links += link_shard(prints[start : start + size].tolist(), nodes[start : start + size].tolist(), radius)
            return pa.RecordBatch.from_pydict({"x": pa.array([a for a, _ in links], pa.int64()), "y": pa.array([b for _, b in links], pa.int64())})

        for batch in batches:
            if not batch.num_rows:
                continue
            pair, part = batch.column("pair").to_numpy(), batch.column("part").to_numpy()
            last = np.flatnonzero((pair != pair[-1]) | (part != part[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0  # where the batch's last shard starts
            if held and (cut or held[-1].column("pair")[-1].as_py() != pair[0] or held[-1].column("part")[-1].as_py() != part[0]):
                yield search(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield search(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield search(pa.Table.from_batches(held))

    return run


def shard_pairs(prints: DataFrame) -> DataFrame:
    """Each fingerprint once for every pair of bit blocks: ``pair`` and ``part``, the bits of those blocks."""
    masks, shift = [], 0
    for width in BLOCKS:
        masks.append(((1 << width) - 1) << shift)
        shift += width
    whole = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in whole]
    pairs = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    return prints.select("print", "node", F.inline(pairs))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's group.

    Texts without words share fingerprint zero and so form a group like any other.  A row
    without an id takes the group of its fingerprint and starts none.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"shards find fingerprints up to {RADIUS} bits apart")

    def hashed(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
        return {"doc_id": batch.column("doc_id"), "print": values.view(np.int64)}

    rows = map_batches(docs.select("doc_id", "text"), hashed, "doc_id long, print long").checkpoint()
    prints = rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    shards = shard_pairs(prints).repartition("pair", "part").sortWithinPartitions("pair", "part")
    groups = connected_components(shards.mapInArrow(_link_sorted(radius), "x long, y long")).withColumnRenamed("node", "linked")
    named = prints.join(groups, F.col("node") == F.col("linked"), "left").select(
        F.col("print").alias("known"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, F.col("print") == F.col("known"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id. Rows without an id go."""
    first = near_duplicates(docs, shingle, radius).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["kept_id"], "left_semi")
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"))
    again = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return rows.withColumn("again", again).where("again = 1").select("row.*")
