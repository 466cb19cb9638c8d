"""Structured Streaming jobs over the response store.

Responses are read as a stream of Parquet files.  Each job writes every micro-batch
to ``output/batch=<id>`` with overwrite, so a restart from the checkpoint that
replays a batch rewrites the same rows instead of adding copies.  The output table
only grows; the job's result is a view over it (latest row per key for running
aggregates, earliest capture per listing for the listing stream).

Late rows: every job accepts rows up to ``LATE`` behind the latest ``fetched_at``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huurlens.operators.extract import parse_pages
from huurlens.operators.feeds import feed_records
from huurlens.plans.feedsites import polderhuis_records, vestingrelo_records
from huurlens.plans.sites import CONFIG_COLUMNS, DETAIL_COLUMNS, detail_listings, site_config
from huurlens.schema import LISTING_COLUMNS, RESPONSES_SCHEMA
from huurlens.session import work_dir
from huurlens.sources.responses import is_json, table_path, usable

STREAM_HTML_SITES = ("duinrand", "kanaalhof", "bosrandwonen", "torenvast")
STREAM_FEED_SITES = ("polderhuis", "vestingrelo")
DETAIL_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/woning/"


def read_response_stream(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """The response store as a stream (new Parquet files become new micro-batches)."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base, "responses").rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a pattern may match one file or a folder of part files


def _run(stream: DataFrame, output: str, checkpoint: str, mode: str, transform) -> None:
    """Run ``stream`` until all available input is processed, writing each batch by id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = None if (output and checkpoint) else work_dir(spark, name)
    return output or os.path.join(root, "table"), checkpoint or os.path.join(root, "checkpoint")


def batch_listings(batch: DataFrame, config: DataFrame, detail_bases: dict[str, str]) -> DataFrame:
    """Record-level listings of one batch of responses: detail pages of the stream's HTML
    sites and records of its feed sites, with the capture's ``fetched_at`` and id."""
    keep = ("fetched_at", "response_id")
    good = usable(batch)
    html = good.where(
        F.col("source").isin(list(STREAM_HTML_SITES)) & ~is_json() & F.col("url").rlike(DETAIL_PATH)
    ).select("response_id", "source", "crawl_id", "url", "final_url", "http_status", "fetched_at", "body")
    cfg = F.broadcast(config.select(*CONFIG_COLUMNS, "layout"))
    pages = parse_pages(html.join(cfg.select("source", "layout"), "source"))
    detail = pages.select("source", *DETAIL_COLUMNS).join(cfg.drop("layout"), "source")
    parts = [detail_listings(detail, STREAM_HTML_SITES, keep=keep).listings]
    for source, rules in (("polderhuis", polderhuis_records), ("vestingrelo", vestingrelo_records)):
        records = feed_records(good.where(F.col("source") == source))
        parts.append(rules(records, detail_bases[source], keep=keep).listings)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_listings(spark: SparkSession, base: str, output: str | None = None, checkpoint: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Listings emitted as self-contained detail pages and feeds arrive; per source and
    URL the earliest capture that yields an available listing is the result."""
    output, checkpoint = _paths(spark, "stream-listings", output, checkpoint)
    sources = list(STREAM_HTML_SITES + STREAM_FEED_SITES)
    config = site_config(spark, base, sources)
    detail_bases = {r["source"]: r["detail_base"] for r in config.select("source", "detail_base").collect()}
    stream = read_response_stream(spark, base, files_per_batch).where(F.col("source").isin(sources))
    _run(stream, output, checkpoint, "append", lambda b: batch_listings(b, config, detail_bases))
    return first_listing_per_url(spark.read.parquet(output))


def first_listing_per_url(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("source", "url").orderBy("fetched_at", "response_id")
    first = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return first.select(*LISTING_COLUMNS)


def stream_first_seen(spark: SparkSession, base: str, output: str | None = None, checkpoint: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """First capture of each listing URL (smallest fetched_at, then id): every batch appends
    its own minimum per URL, and the smallest of those is the result, however late rows come."""
    output, checkpoint = _paths(spark, "stream-first-seen", output, checkpoint)
    stream = usable(read_response_stream(spark, base, files_per_batch)).where(F.col("url").rlike(DETAIL_PATH))
    _run(stream, output, checkpoint, "append", lambda b: b.groupBy("source", "url").agg(
        F.min(F.struct("fetched_at", "response_id", "crawl_id")).alias("first")))
    rows = spark.read.parquet(output)
    best = rows.groupBy("source", "url").agg(F.min("first").alias("first"))
    return best.select(
        "source", "url",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.crawl_id").alias("first_crawl_id"),
    )


def stream_crawl_monitor(spark: SparkSession, base: str, output: str | None = None, checkpoint: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per source and hour of ``fetched_at``: responses, errors and redirects.

    Each batch appends narrow rows; copies of a response are dropped when counting, so late
    rows all count and the result doesn't depend on how the store is split into batches.
    """
    output, checkpoint = _paths(spark, "stream-monitor", output, checkpoint)

    def narrow(batch: DataFrame) -> DataFrame:
        return batch.select("response_id", "source", F.date_trunc("hour", "fetched_at").alias("hour"),
                            (F.col("http_status") >= 400).alias("err"), (F.col("final_url") != F.col("url")).alias("redirect"))

    _run(read_response_stream(spark, base, files_per_batch), output, checkpoint, "append", narrow)
    return spark.read.parquet(output).dropDuplicates(["response_id"]).groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("err").alias("n_err"), F.count_if("redirect").alias("n_redirect"))
