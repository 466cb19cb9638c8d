"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves.  Every ``FAN`` consecutive digests are hashed into the one above them until a
source has a single digest left, its subroot; the subroots of all sources are hashed in the same
way into the root.  Each node is kept as a record from its digest to its children's, so equal
parts are stored once and a proof is read from the root down: the digits of a row's rank say
which child to follow, and the children passed by are its proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huurlens.llm.mixing import running_total
from huurlens.session import cut_lineage, work_dir

FAN = 16  # children of a node
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """Digest of a row's values, each with its length, so that no two rows read the same; null is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def number_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``place``, each row's rank from 0 within ``keys``; rows are dealt by range, so a hot key is spread."""
    by = [F.col(c).asc_nulls_first() for c in (*keys, *order)]
    dealt = cut_lineage(rows.repartitionByRange(*by).select("*", F.spark_partition_id().alias("part"), F.lit(1).alias("one")), "ranks")
    return running_total(dealt, keys, "part", order, "one").withColumnRenamed("before", "place").drop("part", "one")


def build_tree(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Write the nodes over ``leaves`` (``tree``, ``place``, ``digest``, ``size`` of the tree) below ``folder``.

    Returns the records of each height, ``node`` and ``children``, and the top of each tree:
    ``tree``, ``height`` and ``digest``.  A tree of one leaf has that leaf as its top.
    """

    def top(level: DataFrame, height: int) -> DataFrame:
        return level.where("size = 1").select("tree", F.lit(height).alias("height"), "digest")

    level, records = leaves, []
    tops, largest = top(leaves, 0), leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        path = f"{folder}/height={len(records) + 1}"
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        nodes = level.where("size > 1").groupBy("tree", F.expr(f"place div {FAN}").alias("place"), F.expr(f"(size + {FAN - 1}) div {FAN}").alias("size")).agg(
            F.transform(run, lambda child: child["digest"]).alias("children"))
        nodes.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(path)
        level = leaves.sparkSession.read.parquet(path)
        records.append(level.select(F.col("digest").alias("node"), "children").dropDuplicates(["node"]))
        tops, largest = tops.unionByName(top(level, len(records))), -(-largest // FAN)
    return records, tops


def descend(records: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow the digits of each requested ``place`` from the top of its ``tree`` to the leaf.

    ``tops`` has ``tree``, ``height``, ``digest`` and the ``steps`` above it.  The result is
    ``requests`` with ``steps`` from the leaf up: digests before and after the one followed.
    Requests below the same node descend together until they part.
    """
    payload = [c for c in requests.columns if c not in ("tree", "place")]
    wanted = [requests]
    for height in range(1, len(records)):
        parents = wanted[-1].select("tree", F.expr(f"place div {FAN}").alias("place")).distinct()
        wanted.append(cut_lineage(parents, "wanted") if height == 1 else parents)
    reached = None
    for height in range(len(records), 0, -1):
        starts = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "digest", "steps")
        reached = starts if reached is None else reached.unionByName(starts)
        opened = reached.join(records[height - 1], F.col("digest") == F.col("node")).select(
            F.col("tree").alias("in_tree"), F.col("place").alias("parent"), "children", F.col("steps").alias("above"))
        digit = F.expr(f"int(place % {FAN})")
        step = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                        F.array_join(F.slice("children", digit + 2, F.lit(FAN)), "").alias("after"))
        below = wanted[height - 1].join(opened, F.expr(f"tree = in_tree and place div {FAN} = parent"))
        reached = below.select("tree", "place", *(payload if height == 1 else []), F.get("children", digit).alias("digest"),
                               F.concat(F.array(step), "above").alias("steps"))
    lone = tops.where("height = 0").select(F.col("tree").alias("in_tree"), "steps")
    alone = requests.join(lone, F.col("tree") == F.col("in_tree")).select("tree", "place", *payload, "steps")
    return alone if reached is None else reached.select(*alone.columns).unionByName(alone)


def prove_rows(leaves: DataFrame, folder: str | None = None) -> DataFrame:
    """Build the manifest of ``leaves`` and add ``subroot``, ``root`` and ``steps``, the proof of each.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf`` (from ``leaf_digest``); other columns are
    kept.  Within a source, leaves are in order of ``doc_id``, nulls first, rows with the same id by
    digest; a null source comes first and is a source like any other.  Nodes are written
    below ``folder``, a new one by default.  Without rows there is no root and no result.
    """
    folder = folder or work_dir(leaves.sparkSession, "manifest")
    rows = leaves.select("source", "doc_id", "leaf", F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"))
    ranked = cut_lineage(number_rows(rows, ["source"], ["doc_id", "leaf"]), "leaves")
    sources = cut_lineage(number_rows(ranked.groupBy("source").agg(F.count("*").alias("size")), [], ["source"]), "sources")
    known = sources.select(F.col("source").alias("known"), F.col("place").alias("tree"), "size")
    placed = ranked.join(known, F.col("source").eqNullSafe(F.col("known")))
    records, subroots = build_tree(placed.select("tree", "place", F.col("leaf").alias("digest"), "size"), f"{folder}/documents")
    subroots = cut_lineage(subroots, "subroots")
    above = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "digest", F.lit(sources.count()).alias("size"))
    top_records, top = build_tree(above, f"{folder}/sources")
    root = top.first()
    asked = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "height", F.col("digest").alias("subroot"))
    proved = cut_lineage(descend(top_records, top.withColumn("steps", F.expr(f"cast(array() as {STEPS})")), asked), "subroots")
    starts = proved.select(F.col("place").alias("tree"), "height", F.col("subroot").alias("digest"), "steps")
    proofs = descend(records, starts, placed.select("tree", "place", "row"))
    names = proved.select(F.col("place").alias("named"), "subroot")
    return proofs.join(names, F.col("tree") == F.col("named")).select(
        "row.*", "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "steps")


def proof_digest(steps: Column) -> Column:
    """Digest of all digests in a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to by its proof; another root than the manifest's tells that the row was changed."""
    return F.aggregate(steps, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))
