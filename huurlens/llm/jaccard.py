"""Documents that share nearly all of their word n-grams, found with a token-group matrix.

A document is the set of its n-grams, here called tokens.  Similar documents are put in one
group, and the matrix says which tokens occur in a group's union.  What a document has in common
with that union bounds what it shares with any member, so only groups whose bound is high enough
are opened, and there sets are compared exactly.

Links are never missed.  With at least ``SIMILAR`` percent in common, two sets of n tokens differ
in few of them, so of the tokens that are smallest by hash both sets hold a known number in
common.  Ordered from rare to frequent, one of these is among the first few.  Only those are looked
up, and most documents are done at once because theirs occur nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huurlens.llm.repeats import rolling, word_hashes
from huurlens.llm.texts import map_batches
from huurlens.operators.components import connected_components
from huurlens.session import cut_lineage

SHINGLE = 3  # words
SIMILAR = 90  # percent of all tokens of two documents that both have
EXTRA = 8  # one more token is looked at than needed for each so many in a set, to tell rare ones from frequent ones
BANDS, ROWS = 4, 3  # hashes that put similar documents in a group
FREQUENT = 1 << 16  # most frequent tokens, whose exact count is not needed
GROUP = 1 << 21  # tokens in a group; larger ones are cut
CELLS = 1 << 23  # of the matrix of documents and tokens that are multiplied at a time
SEATS = pa.schema({"cell": pa.int64(), "part": pa.int32(), "asks": pa.bool_(), "member": pa.int64(), "tokens": pa.binary()})
DESCRIBED = "doc_id long, n int, key binary, marks array<long>, tokens array<long>"


def token_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of all distinct n-grams of words, A-Z in lower case; a shorter text is one token."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes know ASCII case and white space only
    return np.unique(rolling(word_hashes(words), min(shingle, len(words)))) if words else np.empty(0, np.uint64)


def least_shared(n: int | np.ndarray, similar: int) -> int | np.ndarray:
    """Tokens that a set of ``n`` has in common with any set that it links to, at least."""
    return (n * similar + 99) // 100


def looked_at(n: int, similar: int) -> int:
    """How many tokens of a set are kept: those that may differ, and some that then must agree."""
    return n - least_shared(n, similar) + 1 + n // EXTRA


def describe_sets(docs: DataFrame, shingle: int, similar: int) -> DataFrame:
    """Per row: set size, a key that equal sets share, ``marks`` to group by and the smallest tokens."""
    from xxhash import xxh3_128_digest

    odd = np.random.default_rng(7).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def describe(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch.column("doc_id"), "n": [], "key": [], "marks": [], "tokens": []}
        for text in batch.column("text").to_pylist():
            tokens = token_set(text, shingle)
            least = np.array([(tokens * m).min() if len(tokens) else 0 for m in odd]).reshape(BANDS, ROWS)
            out["n"].append(len(tokens))
            out["key"].append(xxh3_128_digest(tokens.tobytes()))
            out["marks"].append((least * odd[:ROWS]).sum(1).view(np.int64))
            out["tokens"].append(tokens[: looked_at(len(tokens), similar)].view(np.int64))
        return out

    return map_batches(docs.select("doc_id", "text"), describe, DESCRIBED)


def frequent_tokens(nodes: DataFrame, limit: int = FREQUENT) -> DataFrame:
    """``common`` tokens with a ``rank`` by frequency, at most ``limit``, so few that every task can hold them.

    Batches count all their tokens and report the most frequent ones.
    """

    def count(batch: pa.RecordBatch) -> dict:
        tokens, n = np.unique(batch.column("tokens").flatten().to_numpy(), return_counts=True)
        top = np.argsort(-n, kind="stable")[: limit // 16]
        top = top[n[top] > 2]
        return {"common": tokens[top], "n": n[top]}

    counts = map_batches(nodes.select("tokens"), count, "common long, n long").groupBy("common").agg(F.sum("n").alias("n"))
    ranked = counts.orderBy(F.desc("n"), "common").limit(limit)
    return cut_lineage(ranked.select("common", (F.lit(1 << 40) + F.col("n")).alias("rank")), "frequent")


def telling_tokens(nodes: DataFrame, similar: int) -> DataFrame:
    """``node``, ``n`` and ``token``: per set, its rarest tokens, of which any linked set has one; unique ones are left out."""
    least = f"((n * {similar} + 99) div 100)"
    agreed = f"(1 + {least} div {EXTRA})"  # also holds for the smallest set that this one can link to
    each = nodes.select("node", "n", (F.size("tokens") - F.expr(agreed) + 1).alias("first"), F.size("tokens").alias("all"), F.explode("tokens").alias("token"))
    ranked = each.join(F.broadcast(frequent_tokens(nodes)), F.col("token") == F.col("common"), "left").drop("common")
    rare = ranked.where("rank is null").withColumn("rank", F.count("*").over(Window.partitionBy("token"))).where("rank > 1")
    shared = rare.unionByName(ranked.where("rank is not null"))
    own = Window.partitionBy("node")
    placed = shared.withColumn("unique", F.col("all") - F.count("*").over(own)).withColumn("nth", F.row_number().over(own.orderBy("rank", "token")))
    return placed.where("unique + nth <= first").select("node", "n", "token")


def assign_groups(nodes: DataFrame, limit: int) -> DataFrame:
    """``member``, ``cell`` and the number of its ``members``.

    Each set goes to the group of its most popular mark, cut where it has over ``limit`` tokens.
    """
    marks = nodes.select("node", "n", F.explode("marks").alias("mark"))
    popular = marks.groupBy(F.col("mark").alias("known")).agg(F.count("*").alias("sets"), F.sum("n").alias("total"))
    best = marks.join(popular, F.col("mark") == F.col("known")).groupBy("node").agg(F.max(F.struct("sets", "mark", "total")).alias("best"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("best.total") / limit))
    placed = best.select(F.col("node").alias("member"), F.xxhash64("best.mark", part).alias("cell"))
    sizes = placed.groupBy(F.col("cell").alias("sized")).agg(F.count("*").alias("members"))
    return placed.join(sizes, F.col("cell") == F.col("sized")).select("member", "cell", "members")


def find_visits(telling: DataFrame, cells: DataFrame, similar: int) -> DataFrame:
    """``node``, ``n`` and ``cell``: groups that hold a telling token of a set and members of a fitting size.

    Sets of small groups visit the larger ones, so that a popular group never visits each of its stragglers.
    """
    placed = telling.join(cells, F.col("node") == F.col("member")).select("node", "n", "token", F.struct("members", "cell").alias("home"))
    matrix = placed.groupBy(F.col("token").alias("column"), F.col("home").alias("group")).agg(F.min("n").alias("low"), F.max("n").alias("high"))
    fits = F.expr(f"token = column and group > home and 100 * high >= {similar} * n and 100 * n >= {similar} * low")
    return placed.join(matrix, fits).select("node", "n", F.col("group.cell").alias("cell")).distinct()


def link_members(sizes: np.ndarray, tokens: list[np.ndarray], members: int, similar: int) -> list[tuple[int, int]]:
    """Links between sets, of which the first ``members`` are the group and the others ask; enough to join all that link.

    The group is opened only for sets that have enough in common with its union.
    """
    flat = np.concatenate(tokens)
    column = np.unique(flat, return_inverse=True)[1]
    row = np.repeat(np.arange(len(sizes)), sizes)
    union = np.zeros(column.max() + 1, bool)
    union[column[row < members]] = True
    fits = np.bincount(row, union[column], len(sizes)) >= least_shared(sizes, similar)
    often = np.bincount(column[fits[row]], minlength=len(union)) > 1  # other tokens are in nobody's intersection
    keep = fits[row] & often[column]
    rows, columns = row[keep], (np.cumsum(often) - 1)[column[keep]]
    shared = np.zeros((len(sizes), members), np.float32)
    width, order = max(1, CELLS // len(sizes)), np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for low in range(0, int(often.sum()), width):
        here = slice(*np.searchsorted(columns, [low, low + width]))
        has = np.zeros((len(sizes), min(width, int(often.sum()) - low)), np.float32)
        has[rows[here], columns[here] - low] = 1
        shared += has @ has[:members].T
    linked = 100 * shared >= similar * (sizes[:, None] + sizes[None, :members] - shared)
    links, group = [], np.full(members, -1)
    for first in range(members):
        if group[first] < 0:
            group[first], front = first, np.array([first])
            while len(front):
                front = np.flatnonzero(linked[front, :].any(0) & (group < 0))
                group[front] = first
                links += [(first, other) for other in front.tolist()]
    for asking in np.flatnonzero(linked[members:].any(1)).tolist():
        links += [(other, members + asking) for other in np.unique(group[linked[members + asking]]).tolist()]
    return links


def open_groups(docs: DataFrame, cells: DataFrame, visits: DataFrame, shingle: int, similar: int, limit: int) -> DataFrame:
    """Links ``x`` and ``y`` between sets of a group, and between the group and the sets that visit it.

    Many visitors are spread over several tasks, each of which gets the group.
    """
    asked = visits.groupBy(F.col("cell").alias("asked_cell")).agg(F.sum("n").alias("visitors"))
    opened = cells.select(F.col("cell").alias("opened"), "members").distinct().join(
        asked, F.col("opened") == F.col("asked_cell"), "left").where("members > 1 or visitors is not null").select(
        "opened", F.expr(f"int(1 + coalesce(visitors, 0) div {limit})").alias("parts"))
    stay = cells.join(opened, F.col("cell") == F.col("opened")).select(
        "member", "cell", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(False).alias("asks"))
    come = visits.join(opened, F.col("cell") == F.col("opened")).select(
        F.col("node").alias("member"), "cell", F.expr("int(pmod(xxhash64(node), parts))").alias("part"), F.lit(True).alias("asks"))
    needed = stay.unionByName(come).groupBy("member").agg(F.collect_list(F.struct("cell", "part", "asks")).alias("seats"))
    texts = docs.select("doc_id", "text").hint("merge").join(needed, F.col("doc_id") == F.col("member")).select("member", "text", "seats")

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for member, text, seats in zip(*(batch.column(c).to_pylist() for c in ("member", "text", "seats"))):
                tokens = token_set(text, shingle).tobytes()
                held += [s | {"member": member, "tokens": tokens} for s in seats]
                size += len(tokens) * len(seats)
                if size >= 8 * limit:
                    yield pa.RecordBatch.from_pylist(held, schema=SEATS)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=SEATS)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("asks")
        tokens = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
        names = table["member"].to_numpy()
        members = len(names) - int(np.count_nonzero(table["asks"].to_numpy()))
        links = link_members(np.array(list(map(len, tokens))), tokens, members, similar) if members else []
        return pa.table({"x": pa.array([names[a] for a, _ in links], pa.int64()), "y": pa.array([names[b] for _, b in links], pa.int64())})

    return texts.mapInArrow(seat, "cell long, part int, asks boolean, member long, tokens binary").groupBy("cell", "part").applyInArrow(compare, "x long, y long")


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, similar: int = SIMILAR, limit: int = GROUP) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, its own included.

    Two documents link when ``similar`` percent of their n-grams, or more, are in both.  A text
    without words, or null, links with nothing.  Rows that repeat an id must repeat its text.  A
    row without an id takes the component of an equal set and starts none.  Groups of over ``limit``
    tokens are cut.
    """
    described = cut_lineage(describe_sets(docs, shingle, similar), "sets")
    sets = described.where("n > 0 and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("node"), F.any_value(F.struct("n", "marks", "tokens")).alias("set"))
    nodes = cut_lineage(sets.select("key", "node", "set.*"), "nodes")
    telling = cut_lineage(telling_tokens(nodes, similar), "telling")
    live = telling.select(F.col("node").alias("live")).distinct()
    cells = cut_lineage(assign_groups(nodes.select("node", "n", "marks").join(live, F.col("node") == F.col("live"), "left_semi"), limit), "cells")
    visits = cut_lineage(find_visits(telling, cells, similar), "visits")
    groups = connected_components(open_groups(docs, cells, visits, shingle, similar, limit)).withColumnRenamed("node", "linked")
    named = nodes.select("key", "node").join(groups, F.col("node") == F.col("linked"), "left").select(
        F.col("key").alias("known"), F.coalesce("component", "node").alias("component"))
    found = described.select("doc_id", "n", "key").join(named, (F.col("key") == F.col("known")) & (F.col("n") > 0), "left")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
