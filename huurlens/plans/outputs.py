"""Jobs whose result is what they wrote: exports, a per-source rerun, the published merge.

Each writes under ``output`` (or a fresh folder in the checkpoint folder) and returns
the written files read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huurlens.plans.catalog import all_sites, site_job
from huurlens.plans.profiles import TYPED_SITES
from huurlens.session import work_dir
from huurlens.sources import sinks
from huurlens.sources.responses import read_table


def export_listings_json(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    path = output or work_dir(spark, "listings-json")
    sinks.sink_json(all_sites(spark, base).listings, path)
    return sinks.read_json_listings(spark, path)


def export_listings_csv(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    path = output or work_dir(spark, "listings-csv")
    sinks.sink_csv(all_sites(spark, base).listings, path)
    return sinks.read_csv_listings(spark, path)


def export_listings_xml(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    path = output or work_dir(spark, "listings-xml")
    sinks.sink_xml(all_sites(spark, base).listings, path)
    return sinks.read_xml_listings(spark, path)


def _crawls_before(spark: SparkSession, base: str, day: dt.date) -> DataFrame:
    crawls = read_table(spark, base, "crawls")
    kept = crawls.where(F.col("started_at") < F.lit(day).cast("timestamp"))
    return kept.select("crawl_id", F.col("crawl_id").alias("pool_id"))


def overwrite_source_output(
    spark: SparkSession,
    base: str,
    source: str = "polderhuis",
    before: dt.date = dt.date(2024, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """All sites on crawls started before ``before`` are written; then ``source`` alone is
    rerun on all its crawls and replaces only its own partition (cleared when empty)."""
    if source not in TYPED_SITES:
        raise ValueError(f"unknown site profile {source!r}")
    path = output or work_dir(spark, "listings")
    first = site_job(spark, base, list(TYPED_SITES), crawl_map=_crawls_before(spark, base, before)).listings
    sinks.write_listings(first, path)
    rerun = site_job(spark, base, [source]).listings
    sinks.overwrite_source(rerun, path, source)
    return sinks.read_listings(spark, path)


def upsert_published_listings(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Merge the listings into a copy of the published table (or into ``table``) in place."""
    path = table
    if path is None:
        path = work_dir(spark, "published")
        read_table(spark, base, "published_listings").write.parquet(path)
    crawls = read_table(spark, base, "crawls")
    columns = ["source", "crawl_id", "id", "url", "title", "street", "streetnr", "zipcode", "city", "price", "livingsurface", "rooms", "photos"]
    return sinks.merge_into(spark, path, all_sites(spark, base).only(*columns).listings, crawls)
