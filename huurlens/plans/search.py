"""Full-text search in descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huurlens.functions.text import description_text
from huurlens.plans.details import detail_pages
from huurlens.session import cut_lineage

QUERIES = ("balkon met parkeerplaats", "rustige tuin", "één-persoons huishouden")
BEST = 20  # documents for each query
REPEATS, LENGTH = 1.2, 0.75  # Okapi BM25: how soon repeats stop counting, how much long texts are held back


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def search(documents: DataFrame, queries: Sequence[str], best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query by Okapi BM25, with ``rank`` and ``score``; equal ones go by ``url``.

    ``documents`` has ``url``, ``version`` and ``text``; the largest version of a url counts.  Texts are read once and
    never shuffled: each leaves its length and the words that any query asks for.
    """
    spark = documents.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
    wanted = [row["word"] for row in asked.select("word").distinct().collect()]  # as many as the caller's queries have
    said = documents.select("url", "version", words(F.coalesce("text", F.lit(""))).alias("said"))
    hits = F.filter("said", lambda word: word.isin(wanted))
    latest = said.select("url", "version", F.struct(F.size("said").alias("length"), hits.alias("hits")).alias("seen"))
    read = cut_lineage(latest.groupBy("url").agg(F.max_by("seen", "version").alias("seen")).select("url", "seen.*"), "words")
    total, mean = read.agg(F.count("*"), F.avg("length")).first()
    found = read.select("url", "length", F.explode("hits").alias("word")).groupBy("url", "length", "word").agg(F.count("*").alias("times"))
    spread = read.select(F.explode(F.array_distinct("hits")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weights = asked.join(spread, "word").select("query", "word", rarity.alias("rarity"))
    damped = F.col("times") + REPEATS * (1 - LENGTH + LENGTH * F.col("length") / (mean or 1.0))
    scored = found.join(weights, "word").groupBy("query", "url").agg(
        F.sum(F.col("rarity") * F.col("times") * (REPEATS + 1) / damped).alias("score"))
    order = Window.partitionBy("query").orderBy(F.round("score", 6).desc(), "url")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query", "rank", "url", "score")


def description_search(spark: SparkSession, base: str, queries: Sequence[str] = QUERIES) -> DataFrame:
    """Homes whose latest description fits each query best."""
    pages = detail_pages(spark, base, fields=["has_description", "paragraphs"]).where("has_description")
    return search(pages.select("url", F.struct("fetched_at", "response_id").alias("version"), description_text("paragraphs").alias("text")), queries)
