"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream and cut into blocks of equal token
count.  Golden-ratio points mapped through the cumulative target shares say which source
fills each slot of the mix; the r-th slot of a source takes its r-th block, starting over
when the stream is used up.  Any stretch of the mix therefore holds the sources in nearly
their target proportions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huurlens.llm.texts import SPACES, count_words

WEIGHTS = (5, 2, 1)  # by source in code-point order, repeating, null last
SHARE = 1.5  # words in the mix for each word in the input
REPEATS = 2  # times that a source, and so a document, may be used
BLOCK = 4096  # words in a block
CELLS = 4096  # parts in which a source's stream is ordered, so that a large one is no single task
CHUNK = 65536  # slots that are ranked together
GOLDEN = 0.6180339887498949


def running_total(rows: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same keys.

    ``part`` is a coarse rank that agrees with ``order``; totals per part are summed first,
    so a hot key is spread over as many tasks as it has parts.
    """
    keys = list(keys)
    parts = rows.groupBy(*keys, part).agg(F.sum(value).alias("part_total"))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(k).alias(f"part_{k}") for k in keys], F.col(part).alias("part_no"),
                         F.coalesce(F.sum("part_total").over(earlier), F.lit(0)).alias("part_before"))
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    match = F.col(part) == F.col("part_no")
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"part_{k}"))
    summed = rows.withColumn("inner_before", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(parts, match).select(*rows.columns, (F.col("part_before") + F.col("inner_before")).alias("before"))


def source_targets(sized: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target``: words shared by weight, capped at ``repeats`` times a source.

    What a cap cuts off goes to the other sources by weight.  With sources in order of cap per
    weight, the level that all uncapped sources reach is the largest of the levels found when
    every earlier source is capped.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(table, rank % len(weights))).withColumn("cap", F.col("source_size") * float(repeats))
    everything = Window.partitionBy(F.lit(0))
    earlier = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = sources.withColumn("level", left / open_weight)
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"))


def slot_schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """The mix: ``slot``, ``source``, ``block_no`` of its stream, ``round`` of its use and ``take``, the words used of that block.

    Sources get slots until their target is met; the last one may be cut short.  Where the
    points leave a source a few slots short, those follow at the end.
    """
    spark = targets.sparkSession
    plan = targets.where(F.col("target") >= 0.5).withColumn("words", F.round("target").cast("long"))
    blocks, size = F.ceil(F.col("source_size") / block), F.col("source_size")
    rounds = F.floor(F.col("words") / size)
    needed = rounds * blocks + F.ceil((F.col("words") - rounds * size) / block)
    plan = plan.withColumn("blocks", blocks).withColumn("needed", needed.cast("long"))
    slots = plan.agg(F.coalesce(F.sum("needed"), F.lit(0)).alias("n")).first().n
    upto = F.sum("needed").over(Window.orderBy(F.col("source").asc_nulls_last())) / F.lit(float(max(slots, 1)))
    plan = plan.withColumn("high", upto).withColumn("low", F.col("high") - F.col("needed") / F.lit(float(max(slots, 1))))
    bands = plan.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * 1024), F.floor(F.col("high") * 1024))))
    points = spark.range(slots).select(F.col("id").alias("slot"), F.expr(f"(id + 0.5D) * {GOLDEN}D % 1").alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * 1024)).withColumn("chunk", F.floor(F.col("slot") / CHUNK))
    chosen = points.join(bands.select("source", "cell", "low", "high"), "cell").where("point >= low and point < high")
    ranked = running_total(chosen.select("slot", "source", "chunk", F.lit(1).alias("one")), ["source"], "chunk", ["slot"], "one")
    drawn = ranked.groupBy(F.col("source").alias("drawn_source")).agg(F.count("*").alias("drawn"))
    short = plan.join(drawn, F.col("source").eqNullSafe(F.col("drawn_source")), "left").select(
        "source", "needed", F.coalesce("drawn", F.lit(0)).alias("drawn"))
    rest = short.where("needed > drawn").select("source", F.explode(F.expr("sequence(drawn, needed - 1)")).alias("before"))
    every = ranked.select("slot", "source", "before").unionByName(rest.withColumn("slot", F.col("before") + slots))
    every = every.withColumnRenamed("source", "slot_source")
    used = F.expr("floor(before / blocks) * source_size") + F.expr("before % blocks") * block
    room = F.least(F.lit(block), F.col("words") - used, F.col("source_size") - F.expr("before % blocks") * block)
    return every.join(plan, F.col("slot_source").eqNullSafe(F.col("source"))).where("before < needed").select(
        "slot", "source", F.expr("before % blocks").alias("block_no"), F.expr("floor(before / blocks)").alias("round"), room.cast("long").alias("take"))


def size_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``copy`` (numbering equal rows), ``source``, ``size`` and shuffle keys, worked out once."""
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", count_words(F.col("text")).alias("size"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("source"))
    sized = sized.withColumn("copy", copy).withColumn("key", F.xxhash64("doc_id", "text_hash", "copy"))
    return sized.withColumn("part", F.pmod(F.shiftright("key", 40), F.lit(CELLS))).checkpoint()


def mix_documents(sized: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, block: int = BLOCK) -> DataFrame:
    """Every row of ``size_documents`` with its source's size and target and ``taken``, the words the mix takes of it.

    Repeats count, no document exceeds ``repeats`` times its size, and the words taken of a
    source add up to its rounded target.  Documents without words take part with zero.
    ``places`` says where in the mix each use of the document starts: slot, and word of its source's stream.
    """
    targets = source_targets(sized, weights, share, repeats).checkpoint()
    schedule = slot_schedule(targets, block).withColumnRenamed("source", "slot_source")
    placed = running_total(sized.where("size > 0"), ["source"], "part", ["key", "doc_id", "copy"], "size")
    pieces = placed.select("doc_id", "text_hash", "copy", "source", "size", "before", F.explode(F.expr(
        f"sequence(floor(before / {block}), floor((before + size - 1) / {block}))")).alias("piece"))
    used = pieces.join(schedule, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("piece") == F.col("block_no")))
    overlap = F.expr(f"greatest(0, least(before + size, piece * {block} + take) - greatest(before, piece * {block}))")
    start = F.when((F.col("piece") == F.expr(f"floor(before / {block})")) & (overlap > 0), F.struct("round", "slot", "before"))
    taken = used.groupBy("doc_id", "text_hash", "copy").agg(F.sum(overlap).alias("taken"), F.sort_array(F.collect_list(start)).alias("places"))
    taken = taken.select(*[F.col(c).alias(f"used_{c}") for c in taken.columns])
    rows = sized.join(taken, F.expr("doc_id <=> used_doc_id and text_hash = used_text_hash and copy = used_copy"), "left")
    known = targets.select(F.col("source").alias("known"), "source_size", "target")
    return rows.join(known, F.col("source").eqNullSafe(F.col("known"))).select(
        "doc_id", "text_hash", "copy", "source", "size", "source_size", "target",
        F.coalesce("used_taken", F.lit(0)).cast("long").alias("taken"),
        F.transform("used_places", lambda p: F.struct(p["slot"].alias("slot"), p["before"].alias("word"))).alias("places"))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, its last use perhaps cut short.

    Rows are in the order of the schedule, so that any long stretch of what is written from them
    holds the sources near their target shares.
    Whole uses keep the text as it is; a cut one keeps its first words, joined by spaces.
    All columns are kept, and ``n_chars``, where there is one, follows the text.
    """
    taken = mix_documents(size_documents(docs), **options).where("taken > 0").select(
        F.col("doc_id").alias("mix_doc"), F.col("text_hash").alias("mix_hash"), F.col("copy").alias("mix_copy"), "size", "taken", "places")
    columns = docs.columns
    text_hash = F.xxhash64("text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "doc_id", text_hash.alias("text_hash"), "source")
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("source")))
    drawn = rows.join(taken, F.expr("doc_id <=> mix_doc and text_hash = mix_hash and copy = mix_copy"))
    uses = drawn.select("row", "size", "taken", F.posexplode("places").alias("use", "place"))
    left = F.col("taken") - F.col("use") * F.col("size")
    words = F.filter(F.split("row.text", SPACES), lambda w: w != "")
    text = F.when(left >= F.col("size"), F.col("row.text")).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), " "))
    new = uses.withColumn("new_text", text)
    changed = {"text": F.col("new_text"), "n_chars": F.when(left >= F.col("size"), F.col("row.n_chars")).otherwise(F.length("new_text"))
               if "n_chars" in columns else None}
    mixed = new.select("place", F.struct(*[(changed[c] if changed.get(c) is not None else F.col(f"row.`{c}`")).alias(c) for c in columns]).alias("row"))
    return mixed.repartitionByRange("place").sortWithinPartitions("place").select("row.*")
