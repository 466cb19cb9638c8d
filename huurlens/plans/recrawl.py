"""What a new run of a site can take from earlier ones instead of fetching it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huurlens.functions.text import normalize_status
from huurlens.functions.urls import same_path
from huurlens.operators import pages as page_ops
from huurlens.session import cut_lineage
from huurlens.sources.responses import read_profiles, read_table, scan_responses


def plan_fetches(wanted: DataFrame) -> DataFrame:
    """Whether each wanted page must be fetched or an earlier copy will do, and why.

    ``wanted`` has ``source``, ``crawl_id``, ``started_at``, ``url``, the ``card`` that links to the page, and
    ``response_id``, the page stored by that crawl, if any.  The last earlier crawl that stored the page decides:
    if its card said the same, the page is reused.  A crawl only looks back, so later ones never change its plan.
    """
    before = Window.partitionBy("source", "url").orderBy("started_at", "crawl_id").rowsBetween(Window.unboundedPreceding, -1)
    stored = F.when(F.col("response_id").isNotNull(), F.struct("response_id", "card"))
    seen = wanted.withColumn("last", F.last(stored, ignorenulls=True).over(before))
    reason = F.when(F.col("last").isNull(), "new").when(F.col("last.card").eqNullSafe(F.col("card")), "same").otherwise("changed")
    return seen.withColumn("reason", reason).select(
        "source", "crawl_id", "url", F.when(F.col("reason") == "same", "reuse").otherwise("fetch").alias("action"), "reason",
        F.when(F.col("reason") == "same", F.col("last.response_id")).alias("reuse_response_id"))


def incremental_crawl_plan(spark: SparkSession, base: str) -> DataFrame:
    """For each detail page that a crawl links to: fetch it, or reuse the stored one because its card has not changed.

    Cards are compared by text, availability mark and status, so that a badge in other words is no change.
    """
    links = page_ops.page_links(page_ops.html_pages(spark, base, latest=False, only="index"), cards=True)
    links = page_ops.filter_domains(links, read_profiles(spark, base)).withColumn("card", F.struct(
        "card.text", "card.available_mark", normalize_status(F.col("card.status_raw")).alias("status")))
    requests = cut_lineage(page_ops.distinct_requests(links, "card"), "requests")
    crawls = read_table(spark, base, "crawls").select("crawl_id", "started_at").dropDuplicates(["crawl_id"])
    stored = page_ops.usable_latest(scan_responses(spark, base)).where(same_path(F.coalesce("final_url", "url"), "url"))
    wanted = requests.join(crawls, "crawl_id").join(stored.select("crawl_id", "url", "response_id"), ["crawl_id", "url"], "left")
    return plan_fetches(wanted)
