"""Jobs over the response store itself: quarantine, cards, links, requests, samples, counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huurlens.functions.address import split_address_line, split_street, split_title_city as title_parts
from huurlens.functions.text import normalize_status, ustrip
from huurlens.operators import feeds as feed_ops
from huurlens.operators import pages as page_ops
from huurlens.operators.fields import PageField, extract_fields
from huurlens.plans.sites import embedded_state
from huurlens.sources.responses import (
    classify,
    distinct_responses,
    read_profiles,
    read_start_urls,
    read_table,
    scan_responses,
    usable,
)
from huurlens.session import work_dir

TITLE_JOINT = " - "  # between address and city in a title

RESPONSE_COLUMNS = [
    "response_id", "source", "crawl_id", "url", "final_url", "http_status", "content_type", "method",
    "request_body", "body", "fetched_at",
]


def store_split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(usable responses with ``page_kind``, quarantine with a reason), each response once.

    Every distinct ``response_id`` lands in exactly one of the two.
    """
    classified = classify(distinct_responses(scan_responses(spark, base)))
    good = classified.where(F.col("reason").isNull()).select(*RESPONSE_COLUMNS, "page_kind")
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "response_id", "source", "crawl_id", "url", "http_status", "reason"
    )
    return good, quarantine


def scan_responses_job(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Usable responses with their page kind; the others are written to ``quarantine_path``
    with a reason, or to a new folder under the checkpoint folder."""
    good, quarantine = store_split(spark, base)
    quarantine.write.mode("overwrite").parquet(quarantine_path or work_dir(spark, "quarantine"))
    return good


def filter_http_status(spark: SparkSession, base: str, extra=(404,)) -> DataFrame:
    """Responses with a 2xx status or one of ``extra``, each response once."""
    resp = scan_responses(spark, base).select("response_id", "source", "crawl_id", "url", "http_status")
    kept = resp.where(F.col("http_status").between(200, 299) | F.col("http_status").isin(list(extra)))
    return kept.dropDuplicates(["response_id"])


def feed_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per record of every usable JSON feed, record as JSON text."""
    records = feed_ops.feed_records(scan_responses(spark, base))
    return feed_ops.with_record_text(records).select(
        "response_id", "source", "crawl_id", "url", "page_no", "pos", "record"
    )


def embedded_page_count(spark: SparkSession, base: str, source: str = "torenvast") -> DataFrame:
    """The page total and page size a site embeds in ``window.LISTING_STATE`` on its start page."""
    starts = read_start_urls(spark, base).where(F.col("source") == source).select("url").distinct()
    resp = usable(scan_responses(spark, base).where(F.col("source") == source))
    start_pages = resp.join(starts, "url", "left_semi").dropDuplicates(["response_id"])
    state = embedded_state(F.col("body"))
    return start_pages.select(
        "response_id", "crawl_id",
        F.get_json_object(state, "$.preload_data.settings.pager.total_pages").try_cast("int").alias("total_pages"),
        F.get_json_object(state, "$.preload_data.settings.pager.per_page").try_cast("int").alias("per_page"),
    )


def _pages_once(spark: SparkSession, base: str, sources=None, only: str | None = None) -> DataFrame:
    """Usable HTML pages parsed once, each response_id once (``only``: see ``html_pages``)."""
    return page_ops.html_pages(spark, base, sources, latest=False, only=only)


def index_cards(spark: SparkSession, base: str) -> DataFrame:
    cards = page_ops.index_cards(_pages_once(spark, base, only="index"))
    return cards.select(
        "response_id", "source", "crawl_id", "page_url", "pos", "link", "title", "status_raw",
        "available_mark", "has_verhuurd",
    )


def page_links(spark: SparkSession, base: str) -> DataFrame:
    return page_ops.page_links(_pages_once(spark, base, only="index")).drop("page_at")


def filter_domains(spark: SparkSession, base: str) -> DataFrame:
    profiles = read_profiles(spark, base)
    return page_ops.filter_domains(page_links(spark, base), profiles)


def _distinct_requests(spark: SparkSession, base: str) -> DataFrame:
    pages = _pages_once(spark, base, only="index")
    profiles = read_profiles(spark, base)
    links = page_ops.filter_domains(page_ops.page_links(pages), profiles).where(F.col("kind") == "detail")
    return page_ops.distinct_requests(links)


def distinct_requests(spark: SparkSession, base: str) -> DataFrame:
    return _distinct_requests(spark, base)


def follow_links(spark: SparkSession, base: str) -> DataFrame:
    return page_ops.follow_links(_distinct_requests(spark, base), scan_responses(spark, base))


def uncached_links(spark: SparkSession, base: str) -> DataFrame:
    return page_ops.uncached_links(_distinct_requests(spark, base), scan_responses(spark, base))


def _path(url_col: Column) -> Column:
    return F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def crawl_sample(spark: SparkSession, base: str, per_source: int = 20) -> DataFrame:
    """Per source, the ``per_source`` usable detail responses with the smallest hash.

    The hash is Spark's ``xxhash64`` (seed 42) of the decimal response id, so the
    sample is stable across runs.  ``row_number() <= k`` lets Spark keep only the
    top rows per map task before the shuffle, so a large source does not land whole
    in one task.
    """
    resp = usable(scan_responses(spark, base)).where(
        _path(F.col("url")).startswith("/woning/") & (F.col("final_url") == F.col("url"))
    ).select("source", "response_id", "url").dropDuplicates(["response_id"])
    hashed = resp.withColumn("h", F.xxhash64(F.col("response_id").cast("string")))
    w = Window.partitionBy("source").orderBy("h", "response_id")
    return hashed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_source).select(
        "source", "response_id", "url", F.col("rank").cast("int").alias("rank")
    )


def approx_distinct_urls(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per source and month: rows, and HyperLogLog estimates of distinct URLs and final URLs."""
    resp = scan_responses(spark, base).select("source", "url", "final_url", "fetched_at")
    return resp.groupBy("source", F.trunc("fetched_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("url", rsd).alias("n_urls"),
        F.approx_count_distinct("final_url", rsd).alias("n_final"),
    )


def _strip_lang(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r"/?\?lang=[A-Za-z-]+$", ""), r"/+$", "")


def removed_listing_redirects(spark: SparkSession, base: str) -> DataFrame:
    """Detail requests redirected away from the listing, per source, target and month.

    One target holds most rows; counts are partial aggregates per map task, and the
    distinct URL count is planned as a two-level aggregation keyed first by URL, so
    the hot target never gathers raw rows in one task.
    """
    resp = scan_responses(spark, base).select(
        "response_id", "source", "url", "final_url", "http_status", "fetched_at"
    ).dropDuplicates(["response_id"])
    redirects = resp.where(
        _path(F.col("url")).startswith("/woning/")
        & F.col("http_status").between(200, 299)
        & (_strip_lang(F.col("final_url")) != _strip_lang(F.col("url")))
    )
    return redirects.groupBy("source", "final_url", F.trunc("fetched_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("url").alias("n_urls")
    )


FEED_STATUS_PATHS = ("$.data.tmp_label", "$.status", "$.availability_status", "$.front_status")


def status_values(spark: SparkSession, base: str) -> DataFrame:
    """Every raw availability text (cards, detail pages, feed fields) with its normalised value."""
    pages = _pages_once(spark, base)
    cards = page_ops.index_cards(pages).select(F.col("status_raw").alias("raw"))
    details = pages.where(F.col("is_detail") & F.col("status_text").isNotNull()).select(
        F.col("status_text").alias("raw")
    )
    records = feed_ops.feed_records(scan_responses(spark, base))
    rec = F.col("rec")
    present = [feed_ops.leaf_type(rec, p).isNotNull() for p in FEED_STATUS_PATHS]
    has_any = present[0]
    for p in present[1:]:
        has_any = has_any | p
    feed_raw = F.coalesce(*[feed_ops.leaf_str(rec, p) for p in FEED_STATUS_PATHS])
    feeds = records.select(has_any.alias("has"), feed_raw.alias("raw")).where("has").select("raw")
    raw = cards.unionByName(details).unionByName(feeds)
    return raw.groupBy("raw").agg(F.count(F.lit(1)).alias("n")).select(
        "raw", normalize_status(F.col("raw")).alias("status"), "n"
    )


FEED_TITLE_PATHS = ("$.title", "$.short_title", "$.data.tmp_streetAddress")


def street_split(spark: SparkSession, base: str) -> DataFrame:
    """Street and house number of every distinct title (detail pages and feed titles)."""
    pages = _pages_once(spark, base)
    titles = pages.where(F.col("is_detail")).select(F.col("title"))
    rec = F.col("rec")
    records = feed_ops.feed_records(scan_responses(spark, base))
    feed_titles = records.select(F.coalesce(*[feed_ops.leaf_str(rec, p) for p in FEED_TITLE_PATHS]).alias("title"))
    distinct = titles.unionByName(feed_titles).where(
        F.col("title").isNotNull() & (F.length(ustrip(F.col("title"))) > 0)
    ).distinct()
    parts = split_street(F.col("title"))
    return distinct.select("title", parts["street"].alias("street"), parts["streetnr"].alias("streetnr"))


def address_split(spark: SparkSession, base: str) -> DataFrame:
    """Zipcode and city of every distinct detail address line (last-token city rule)."""
    pages = _pages_once(spark, base)
    addresses = pages.where(F.col("address").isNotNull()).select(ustrip(F.col("address")).alias("address")).distinct()
    parts = split_address_line(F.col("address"))
    return addresses.select("address", parts["zipcode"].alias("zipcode"), parts["city"].alias("city"))


PAGE_FIELDS = (
    PageField("title", "h1"),
    PageField("cards", "a", ("class", "card-link"), take="href", every=True),
    PageField("paragraphs", "p", every=True),
    PageField("latitude", "meta", ("itemprop", "latitude"), take="content"),
)


def page_fields(spark: SparkSession, base: str, fields: Sequence[PageField] = PAGE_FIELDS) -> DataFrame:
    """Values of the named fields in every stored HTML page, one row per page and field."""
    pages = usable(scan_responses(spark, base)).where(F.lower("content_type").startswith("text/html")).select("response_id", "body")
    return extract_fields(pages, fields).dropDuplicates(["response_id"]).select("response_id", F.explode("fields").alias("field", "values"))


def split_title_city(spark: SparkSession, base: str) -> DataFrame:
    """Published titles in the form ``address - city``, split into street, number and city."""
    titles = read_table(spark, base, "published_listings").select("url", F.concat_ws(TITLE_JOINT, "title", "city").alias("title"))
    return titles.select("url", "title", title_parts(F.col("title")).alias("parts")).select("url", "title", "parts.*")


# SQL stating the expected result (DuckDB, tables registered as views under their names) of the jobs
# above whose result SQL can state without reading HTML.

FILTER_HTTP_STATUS_SQL = """
SELECT DISTINCT response_id, source, crawl_id, url, http_status
FROM responses
WHERE http_status BETWEEN 200 AND 299 OR http_status IN (404)
"""

SCAN_RESPONSES_SQL = """
SELECT response_id, source, crawl_id, url, final_url, http_status, content_type, method, request_body, body,
       fetched_at,
       CASE WHEN lower(content_type) LIKE 'application/json%' THEN 'feed' ELSE 'html' END AS page_kind
FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS rn FROM responses)
WHERE rn = 1
  AND http_status BETWEEN 200 AND 299
  AND body IS NOT NULL AND length(trim(body, E' \\t\\n\\r')) > 0
  AND NOT (coalesce(lower(content_type) LIKE 'application/json%', false) AND NOT coalesce(json_valid(body), false))
"""

REMOVED_LISTING_REDIRECTS_SQL = """
WITH once AS (
  SELECT DISTINCT response_id, source, url, final_url, http_status, fetched_at FROM responses
), norm AS (
  SELECT *,
         regexp_replace(regexp_replace(url, '/?\\?lang=[A-Za-z-]+$', ''), '/+$', '') AS u,
         regexp_replace(regexp_replace(final_url, '/?\\?lang=[A-Za-z-]+$', ''), '/+$', '') AS f
  FROM once
  WHERE regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) LIKE '/woning/%'
    AND http_status BETWEEN 200 AND 299
)
SELECT source, final_url, CAST(date_trunc('month', fetched_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT url) AS BIGINT) AS n_urls
FROM norm
WHERE u <> f
GROUP BY ALL
"""

EMBEDDED_PAGE_COUNT_SQL = """
WITH starts AS (SELECT DISTINCT url FROM start_urls WHERE source = 'torenvast'),
pages AS (
  SELECT DISTINCT r.response_id, r.crawl_id, r.body
  FROM responses r JOIN starts s ON r.url = s.url
  WHERE r.source = 'torenvast' AND r.http_status BETWEEN 200 AND 299
    AND r.body IS NOT NULL AND length(trim(r.body, E' \\t\\n\\r')) > 0
), state AS (
  SELECT response_id, crawl_id,
         nullif(regexp_extract(body, 'window\\.LISTING_STATE\\s*=\\s*(\\{.*?\\})\\s*;\\s*</script>', 1), '') AS s
  FROM pages
)
SELECT response_id, crawl_id,
       TRY_CAST(json_extract_string(s, '$.preload_data.settings.pager.total_pages') AS INTEGER) AS total_pages,
       TRY_CAST(json_extract_string(s, '$.preload_data.settings.pager.per_page') AS INTEGER) AS per_page
FROM state
"""
