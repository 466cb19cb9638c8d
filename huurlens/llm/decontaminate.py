"""Benchmark decontamination by winnowing: find test passages inside training documents.

Words are hashed, and of every ``WINDOW`` consecutive words only the smallest 5-gram hash is
kept as fingerprint.  Two texts that share ``WINDOW`` words in a row pick the same fingerprint
there, so joining fingerprints finds every shared window; each hit is then confirmed on the
hash of the whole window and extended to all the words it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huurlens.llm.texts import ascii_lower, count_words, split_words

WINDOW = 10  # words; a shorter item counts as one window of its own length
GRAM = 5  # words in a fingerprint; half a window, so that two of them hash a whole window
#: Everything but digits, lower-case letters and non-ASCII characters separates words.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same for a text that still has its capitals, which are letters too.
CASED_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _hashed(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``grams``, the hash of every 5-gram, and ``words``, the hash of every word."""
    hashed = rows.withColumn("words", F.transform(split_words(ascii_lower(text), GAPS), lambda w: F.xxhash64(w)))
    return hashed.withColumn("grams", F.expr(
        f"""if(size(words) >= {GRAM}, transform(sequence(0, size(words) - {GRAM}),
            i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(GRAM))})), array())"""))


def _winnowed(rows: DataFrame) -> DataFrame:
    """Add ``picked``: each fingerprint with the run of windows (start, hashes) that chose it."""
    steps = WINDOW - GRAM
    windows = f"sequence(0, size(grams) - {steps + 1})"
    smallest = f"least({', '.join(f'grams[i + {k}]' for k in range(steps + 1))})"
    hashed = rows.select(
        "*", F.expr(f"if(size(grams) > {steps}, transform({windows}, i -> {smallest}), array())").alias("prints"),
        F.expr(f"if(size(grams) > {steps}, transform({windows}, i -> xxhash64(grams[i], grams[i + {steps}])), array())").alias("spans"))
    starts = hashed.withColumn("runs", F.expr(
        """if(size(prints) > 0, filter(sequence(0, size(prints) - 1),
           i -> i = 0 or prints[i] != prints[greatest(i - 1, 0)]), array())"""))
    return starts.withColumn("picked", F.expr(
        """transform(runs, (s, i) -> struct(prints[s] as print, s as start,
           slice(spans, s + 1, coalesce(get(runs, i + 1), size(spans)) - s) as spans))"""))


def _short(rows: DataFrame, lengths: list[int]) -> Column:
    """The windows of items too short to winnow: every run of so many words, whole."""
    parts = [F.expr(
        f"""if(size(words) >= {n}, transform(sequence(0, size(words) - {n}), i ->
            struct(xxhash64({n}, slice(words, i + 1, {n})) as print, i as start,
                   array(xxhash64({n}, slice(words, i + 1, {n}))) as spans)), array())""") for n in lengths]
    return F.concat(*parts)


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``print``, ``span``, ``length`` and the ids of the items that hold each window."""
    items = _winnowed(_hashed(benchmark.select("item_id", "text"), F.col("text")))
    whole = F.expr("""array(struct(xxhash64(size(words), words) as print, 0 as start,
                      array(xxhash64(size(words), words)) as spans))""")
    size = F.size("words")
    rows = items.where(size > 0).select("item_id", F.least(size, F.lit(WINDOW)).alias("length"),
                                        F.inline_outer(F.when(size < WINDOW, whole).otherwise(F.col("picked"))))
    rows = rows.select(F.col("item_id").cast("string").alias("item"), "length", "print", F.explode("spans").alias("span"))
    return rows.groupBy("print", "span", "length").agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per contaminated document: ``doc``, ``text_hash``, ``n_hit`` words and the ``items`` found.

    A word is hit when it lies inside an occurrence of a window.  Rows with the same id and
    text share one result.  Items without words match nothing; an item without an id still
    marks words but is not listed.  No benchmark rows means no hits.
    """
    windows = item_windows(benchmark).checkpoint()
    lengths = [r.length for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    keyed = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash"), F.col("text").alias("body"))
    hashed = _winnowed(_hashed(keyed, F.col("body")))
    prints = F.concat("picked", _short(hashed, lengths)) if lengths else F.col("picked")
    # the outer form: for the plain one Spark would add a filter that works the arrays out again
    prints = hashed.select("doc", "text_hash", F.inline_outer(prints)).where("print is not null")
    hits = prints.join(windows.select("print").distinct(), "print", "left_semi")
    hits = hits.select("doc", "text_hash", "print", "start", F.posexplode("spans").alias("step", "span"))
    found = hits.join(windows, ["print", "span"]).select(
        "doc", "text_hash", "items", F.struct((F.col("start") + F.col("step")).alias("at"), "length").alias("hit"))
    per_doc = found.groupBy("doc", "text_hash").agg(
        F.array_sort(F.collect_set("hit")).alias("hits"), F.flatten(F.collect_set("items")).alias("items"))
    covered = F.expr("""aggregate(hits, struct(0 as n, 0 as done), (a, h) -> struct(
        a.n + greatest(h.at + h.length - greatest(h.at, a.done), 0) as n, greatest(a.done, h.at + h.length) as done)).n""")
    return per_doc.select("doc", "text_hash", covered.cast("long").alias("n_hit"),
                          F.array_sort(F.array_distinct("items")).alias("items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with its number of words, hit words and items, clean ones with zeros."""
    hits = find_contamination(docs, benchmark)
    counted = docs.select("doc_id", F.xxhash64("text").alias("key"), count_words(F.col("text"), CASED_GAPS).alias("n_words"))
    joined = counted.join(hits, counted.doc_id.eqNullSafe(hits.doc) & (counted.key == hits.text_hash), "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, all their columns kept."""
    hits = find_contamination(docs, benchmark)
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["doc"]) & (F.xxhash64(docs["text"]) == hits["text_hash"]), "left_anti")
