"""Page tables derived from the response store: parsed HTML pages, cards and link edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huurlens.functions.text import ustrip
from huurlens.functions.urls import canonical_url, host_allowed, url_host
from huurlens.operators.extract import KEY_COLUMNS, parse_pages
from huurlens.sources.responses import NOT_BLANK, is_json, latest_per_url, read_profiles, scan_responses, usable

# Detail pages live under /woning/<slug> or /aanbod/<slug>.
DETAIL_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/(woning|aanbod)/[^/?#]+"


def remap_crawls(df: DataFrame, crawl_map: DataFrame | None) -> DataFrame:
    """Pool crawls: rows of ``crawl_map.crawl_id`` take ``crawl_map.pool_id`` as crawl_id."""
    if crawl_map is None:
        return df
    mapped = df.join(crawl_map, "crawl_id", "inner")
    return mapped.withColumn("crawl_id", F.col("pool_id")).drop("pool_id")


def html_pages(
    spark: SparkSession,
    base: str,
    sources: list[str] | None = None,
    crawl_map: DataFrame | None = None,
    latest: bool = True,
    responses: DataFrame | None = None,
    profiles: DataFrame | None = None,
    only: str | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Usable HTML responses of ``sources``, parsed once, latest capture per crawl and URL.

    Filters (source, status, content type, body present) sit below the extraction pass
    so they reach the Parquet scan; the body is dropped by the pass, so the shuffle
    that picks the latest capture carries only extracted fields.  ``only='index'``
    keeps bodies that mention ``results`` and ``only='detail'`` URLs under a listing
    path, so pages a job cannot use are never parsed.  ``fields`` names the page fields
    to read, by default all.
    """
    resp = responses if responses is not None else scan_responses(spark, base)
    if sources is not None:
        resp = resp.where(F.col("source").isin(list(sources)))
    resp = usable(resp).where(~is_json())
    if only == "index":
        resp = resp.where(F.instr(F.col("body"), "results") > 0)
    elif only == "detail":
        resp = resp.where(F.col("url").rlike(DETAIL_PATH))
    resp = resp.select(*KEY_COLUMNS, "body")
    resp = remap_crawls(resp, crawl_map)
    layouts = (profiles if profiles is not None else read_profiles(spark, base)).select("source", "layout")
    parsed = parse_pages(resp.join(layouts, "source", "left"), fields=fields)
    return latest_per_url(parsed) if latest else parsed.dropDuplicates(["response_id"])


def index_cards(pages: DataFrame) -> DataFrame:
    """One row per card of every index page, in document order (``pos`` from 0)."""
    return pages.where(F.col("is_index")).select(
        "response_id", "source", "crawl_id", F.col("url").alias("page_url"), "fetched_at",
        F.explode("cards").alias("card"),
    ).select(
        "response_id", "source", "crawl_id", "page_url", "fetched_at",
        F.col("card.pos").alias("pos"),
        F.col("card.link").alias("link"),
        F.coalesce(ustrip(F.col("card.title")), F.lit("")).alias("title"),
        F.col("card.status_raw").alias("status_raw"),
        F.col("card.available_mark").alias("available_mark"),
        F.col("card.has_verhuurd").alias("has_verhuurd"),
    )


def page_links(pages: DataFrame, cards: bool = False) -> DataFrame:
    """Edges of index pages: each card's first link (``detail``, pos = card pos) and every
    ``a.next`` anchor (``next``, pos = -1), made canonical against the page URL.
    ``page_at`` is when the page was fetched.  With ``cards``, details carry their ``card`` and
    next-page links are left out."""
    index = pages.where(F.col("is_index"))
    detail = index.select(
        "source", "crawl_id", F.col("url").alias("src_url"), F.col("fetched_at").alias("page_at"), F.explode("cards").alias("card")
    ).select(
        "source", "crawl_id", "src_url", "page_at",
        canonical_url(F.col("src_url"), F.col("card.link")).alias("dst_url"),
        F.lit("detail").alias("kind"),
        F.col("card.pos").alias("pos"),
        *([F.col("card")] if cards else []),
    ).where(F.col("dst_url").isNotNull())
    if cards:
        return detail
    nxt = index.select(
        "source", "crawl_id", F.col("url").alias("src_url"), F.col("fetched_at").alias("page_at"), F.explode("next_hrefs").alias("href")
    ).select(
        "source", "crawl_id", "src_url", "page_at",
        canonical_url(F.col("src_url"), F.col("href")).alias("dst_url"),
        F.lit("next").alias("kind"),
        F.lit(-1).alias("pos"),
    )
    return detail.unionByName(nxt)


def filter_domains(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Links whose host is an allowed domain of their source or a subdomain of one."""
    domains = profiles.select("source", "allowed_domains")
    joined = links.join(domains, "source", "inner")
    return joined.where(host_allowed(url_host(F.col("dst_url")), F.col("allowed_domains"))).drop(
        "allowed_domains"
    )


def distinct_requests(detail_links: DataFrame, *also: str) -> DataFrame:
    """Each detail URL once per crawl: first occurrence by the page's fetch time, then pos
    (ties: smaller page URL), with the count of all occurrences and the columns ``also`` of the first.

    ``min_by`` is a partial aggregate, so the shuffle carries one row per URL and map
    task, not every occurrence.
    """
    order = F.struct(F.col("page_at"), F.col("pos"), F.col("src_url"))
    return detail_links.groupBy("source", "crawl_id", F.col("dst_url").alias("url")).agg(
        F.min_by(F.struct("src_url", "pos", *also), order).alias("first"),
        F.count(F.lit(1)).alias("n_links"),
    ).select(
        "source", "crawl_id", "url",
        F.col("first.src_url").alias("first_page_url"),
        F.col("first.pos").alias("first_pos"),
        "n_links", *(f"first.{name}" for name in also),
    )


def usable_latest(responses: DataFrame) -> DataFrame:
    """Narrow view of usable responses: latest per crawl and URL (body dropped first)."""
    narrow = usable(responses).select("response_id", "source", "crawl_id", "url", "final_url", "fetched_at")
    return latest_per_url(narrow)


def follow_links(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The stored page each requested URL points to in the same crawl (latest capture)."""
    stored = usable_latest(responses).select("crawl_id", "url", "response_id", "final_url")
    return requests.join(stored, ["crawl_id", "url"], "inner").select(
        "source", "crawl_id", "url", "response_id",
        (F.col("final_url") != F.col("url")).alias("redirected"),
    )


def uncached_links(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requested URLs with no usable stored response in their crawl, with the last status seen.

    Only URL-level rows are shuffled: the responses side is cut to keys and status first.
    """
    narrow = responses.select(
        "crawl_id", "url", "response_id", "fetched_at", "http_status",
        (F.col("http_status").between(200, 299) & F.coalesce(F.col("body").rlike(NOT_BLANK), F.lit(False))).alias("ok"),
    )
    per_url = narrow.groupBy("crawl_id", "url").agg(
        F.max(F.col("ok").cast("int")).alias("any_ok"),
        F.max_by("http_status", F.struct("fetched_at", "response_id")).alias("last_status"),
    )
    keyed = requests.select("source", "crawl_id", "url")
    joined = keyed.join(per_url, ["crawl_id", "url"], "left")
    return joined.where(F.coalesce(F.col("any_ok"), F.lit(0)) == 0).select(
        "source", "crawl_id", "url", F.col("last_status").cast("int").alias("last_status")
    )
