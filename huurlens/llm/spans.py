"""Find the spans that regular expressions match, with positions, in Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def locate(docs: DataFrame, patterns: dict[str, str], worth: str) -> DataFrame:
    """One row per match: ``doc``, ``text_hash``, ``row``, ``kind``, ``start``, ``end``, ``match``, ``lead`` and ``trail``.

    Matches of each pattern are leftmost and do not overlap.  Positions are code points, the
    end exclusive; ``lead`` and ``trail`` are what stands just before and after, at most 40 characters.
    Only texts in which ``worth`` matches are searched.  Splitting a text at its matches
    gives the stretches between them, whose running length is where each match starts.
    """
    rows = docs.where(F.col("text").rlike(worth)).select(
        F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), "text")
    found = rows.select("doc", "text_hash", "row", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.split("text", rule, -1).alias("gaps"),
                 F.regexp_extract_all("text", F.lit(rule), F.lit(0)).alias("matches"))
        for kind, rule in patterns.items()])).alias("f")).where(F.size("f.matches") > 0)
    pairs = found.select("doc", "text_hash", "row", "f.kind", F.posexplode(F.arrays_zip("f.gaps", "f.matches")).alias("step", "p"))
    size = F.length("p.gaps") + F.length("p.matches")
    before = Window.partitionBy("row", "kind").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("p.gaps")
    trail = F.lead(F.left(F.col("p.gaps"), F.lit(40))).over(Window.partitionBy("row", "kind").orderBy("step"))
    placed = pairs.select("doc", "text_hash", "row", "kind", start.alias("start"), F.col("p.matches").alias("match"),
                          F.right(F.col("p.gaps"), F.lit(40)).alias("lead"), trail.alias("trail"))
    return placed.where("match is not null").withColumn("end", F.col("start") + F.length("match"))


def beyond_rules(found: DataFrame) -> DataFrame:
    """The spans found by rule (``base``), and those of the others that overlap none of them."""
    order = Window.partitionBy("row").orderBy("start", F.col("end").desc(), "kind")
    reached = F.max(F.when(F.col("base"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(F.col("base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    clear = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(ahead >= F.col("end"), F.lit(True))
    return found.withColumn("clear", clear).where("base or clear").drop("clear")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of an array of spans, comma-joined in its order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report(docs: DataFrame, spans: DataFrame, kinds: list[str], order: list[str]) -> DataFrame:
    """Each document with counts ``n_<kind>`` and a digest of its base spans, and all spans as text.

    ``spans`` holds ``doc``, ``text_hash``, ``kind``, ``start``, ``end`` and ``base``; they are
    listed by ``order``, in which ``rank`` is a kind's place in ``kinds``.  Null texts and texts
    without spans get zeros and empty lists.
    """
    rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    fields = [rank.alias("rank") if c == "rank" else F.col(c) for c in order]
    per_doc = spans.groupBy("doc", "text_hash").agg(F.array_sort(F.collect_set(F.struct(*fields, "kind", "end", "base"))).alias("spans"))
    joined = docs.select("doc_id", F.xxhash64("text").alias("key")).join(
        per_doc, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("key") == F.col("text_hash")), "left")
    joined = joined.withColumn("base", F.expr("filter(spans, s -> s.base)"))
    counts = [F.coalesce(F.expr(f"size(filter(base, s -> s.kind = '{k}'))"), F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds]
    return joined.select("doc_id", *[F.when(F.col("base").isNull(), 0).otherwise(c).alias(f"n_{k}") for c, k in zip(counts, kinds)],
                         F.sha2(F.coalesce(span_text(F.col("base")), F.lit("")), 256).alias("base_sha256"),
                         F.coalesce(span_text(F.col("spans")), F.lit("")).alias("spans"))
