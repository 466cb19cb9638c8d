"""Index page walks and the stop rules that end them, as joins and running windows.

A crawler stops early; a table job cannot.  Instead every captured index page is
read, pages are numbered by the walk, and running predicates over page order drop
what the crawler would never have reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huurlens.functions.text import is_rented
from huurlens.functions.urls import canonical_url, page_param
from huurlens.session import cut_lineage

# How the next index page is found on a page.
NEXT_RULES = ("next_class", "first_pagination", "volgende_text")


def next_href(rule: str | Column) -> Column:
    """The href that leads to the next index page under ``rule``."""
    by_rule = {
        "next_class": F.get(F.col("next_hrefs"), 0),
        "first_pagination": F.get(F.col("pagination_hrefs"), 0),
        "volgende_text": F.get(F.col("volgende_hrefs"), 0),
    }
    if isinstance(rule, str):
        return by_rule[rule]
    expr = None
    for name, value in by_rule.items():
        expr = F.when(rule == name, value) if expr is None else expr.when(rule == name, value)
    return expr


_WALK_SQL = """
WITH RECURSIVE walk (source, crawl_id, url, response_id, next_url, page_no, path) AS (
  SELECT s.source, s.crawl_id, s.url, e.response_id, e.next_url, 1, array(s.url)
  FROM {starts} s JOIN {edges} e
    ON s.source = e.source AND s.crawl_id = e.crawl_id AND s.url = e.url
  UNION ALL
  SELECT w.source, w.crawl_id, e.url, e.response_id, e.next_url, w.page_no + 1, concat(w.path, array(e.url))
  FROM walk w JOIN {edges} e
    ON w.source = e.source AND w.crawl_id = e.crawl_id AND w.next_url = e.url
  WHERE w.next_url IS NOT NULL AND NOT array_contains(w.path, w.next_url)
)
SELECT source, crawl_id, page_no, url, response_id FROM walk
"""


def walk_next_links(pages: DataFrame, starts: DataFrame, rule: str | Column = "next_class") -> DataFrame:
    """Follow next-page links from each crawl's start URL, numbering pages from 1.

    ``pages``: parsed index pages (latest per crawl and URL).  ``starts``: source,
    crawl_id, url.  The walk ends at a page without a next link, a link with no stored
    page, or a page already visited in this walk (the path array), so loops end and
    each page is visited once.  Depth is unbounded.

    The walk is a recursive CTE: one level per page of depth, each level a join of
    the open walks with the narrow edge table.  The edge table is checkpointed first
    so no level re-reads or re-parses pages, and Spark knows its size when it chooses a join.
    """
    spark = pages.sparkSession
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    edges = pages.where(F.col("is_index")).select(
        "source", "crawl_id", "url", "response_id",
        canonical_url(F.col("url"), next_href(rule)).alias("next_url"),
    )
    edges = cut_lineage(edges, "edges")
    return spark.sql(_WALK_SQL, starts=starts.select("source", "crawl_id", "url"), edges=edges)


def walk_page_range(pages: DataFrame, totals: DataFrame) -> DataFrame:
    """Pages ``1..total_pages`` (``start_url?_paged=N``), cut at the first page not stored.

    ``totals``: source, crawl_id, start_url, total_pages.  A missing or non-positive
    total gives no pages.
    """
    wanted = totals.where(F.col("total_pages") >= 1).select("source", "crawl_id", "start_url", "total_pages")
    stored = pages.select(
        "crawl_id", "url", "response_id", page_param(F.col("url")).alias("page_no"),
        F.regexp_replace("url", r"\?_paged=[0-9]+$", "").alias("start_url"),
    ).where(F.col("url") == F.concat("start_url", F.lit("?_paged="), F.col("page_no").cast("string")))
    ranged = stored.join(wanted, ["crawl_id", "start_url"]).where(F.col("page_no").between(1, F.col("total_pages")))
    w = Window.partitionBy("crawl_id", "start_url").orderBy("page_no")
    return ranged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == F.col("page_no")).select(
        "source", "crawl_id", "page_no", "url", "response_id"
    )


def take_until_empty_page(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Consecutive numbered pages ``?_paged=1,2,...`` while each is stored and has cards.

    The first missing or empty page and every later one drop, even when stored.
    """
    base = starts.select(
        "source", "crawl_id", F.regexp_replace("url", r"\?_paged=[0-9]+$", "").alias("base")
    ).dropDuplicates()
    numbered = pages.where(F.col("is_index")).select(
        "source", "crawl_id", "url", "response_id",
        page_param(F.col("url")).alias("page_no"),
        F.size("cards").cast("long").alias("n_cards"),
        F.regexp_replace("url", r"\?_paged=[0-9]+$", "").alias("base"),
    ).where(F.col("page_no").isNotNull() & F.col("url").rlike(r"\?_paged=[0-9]+$"))
    numbered = numbered.join(base, ["source", "crawl_id", "base"], "left_semi")
    w = Window.partitionBy("crawl_id").orderBy("page_no")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return (
        numbered.withColumn("_rn", F.row_number().over(w))
        .withColumn("_stop", F.max(((F.col("page_no") != F.col("_rn")) | (F.col("n_cards") == 0)).cast("int")).over(running))
        .where(F.col("_stop") == 0)
        .select("source", "crawl_id", "page_no", "url", "response_id", "n_cards")
    )


def take_until_rented(cards: DataFrame) -> DataFrame:
    """Cards in (page_no, pos) order up to, not including, the first whose markup says
    ``Verhuurd`` (case-sensitive).

    The stop point is found on page-level aggregates (first flagged position per page,
    then the first flagged page per crawl), so no task ever sorts all cards of a crawl.
    """
    per_page = cards.where(F.col("has_verhuurd")).groupBy("crawl_id", "page_no").agg(
        F.min("pos").alias("first_pos")
    )
    stop = per_page.groupBy("crawl_id").agg(F.min(F.struct("page_no", "first_pos")).alias("stop"))
    joined = cards.join(stop, "crawl_id", "left")
    before = (
        F.col("stop").isNull()
        | (F.col("page_no") < F.col("stop.page_no"))
        | ((F.col("page_no") == F.col("stop.page_no")) & (F.col("pos") < F.col("stop.first_pos")))
    )
    return joined.where(before).drop("stop")


def page_status_counts(walked: DataFrame, cards: DataFrame, exact_rented: Column | None = None) -> DataFrame:
    """Per walked page: cards, rented badges and whether all are rented (0 = 0 counts).

    ``walked``: source, crawl_id, page_no, response_id (plus any rule columns).  A badge
    is rented by the status rule or, where ``exact_rented`` (evaluated on the walked
    page's columns) is true, only when it is exactly ``Verhuurd``.  Pages without cards
    are kept with zero counts.
    """
    per_card = cards.select("response_id", F.col("pos").alias("_card"), "status_raw")
    joined = walked.join(per_card, "response_id", "left")
    rented = is_rented(F.col("status_raw"))
    if exact_rented is not None:
        rented = F.when(exact_rented, F.coalesce(F.col("status_raw") == "Verhuurd", F.lit(False))).otherwise(rented)
    counted = joined.groupBy("source", "crawl_id", "page_no").agg(
        F.count("_card").alias("n_links"),
        F.count_if(F.col("_card").isNotNull() & rented).alias("n_rented"),
    )
    return counted.select(
        "source", "crawl_id", "page_no",
        F.col("n_links").cast("long").alias("n_links"),
        F.col("n_rented").cast("long").alias("n_rented"),
        (F.col("n_links") == F.col("n_rented")).alias("all_rented"),
    )


def stop_at_rented_page(counts: DataFrame) -> DataFrame:
    """Per crawl, keep pages before the first all-rented page; it and later pages drop."""
    w = Window.partitionBy("crawl_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("_stop", F.max(F.col("all_rented").cast("int")).over(w)).where(
        F.col("_stop") == 0
    ).drop("_stop")


def zip_link_status(pages: DataFrame) -> DataFrame:
    """The i-th card link of a page paired with the i-th badge of the page (two lists)."""
    index = pages.where(F.col("is_index")).select(
        "crawl_id", F.col("url").alias("page_url"),
        F.transform("cards", lambda c: c["link"]).alias("links"), "badges",
    )
    return index.select("crawl_id", "page_url", "badges", F.posexplode("links").alias("i", "link")).select(
        "crawl_id", "page_url", "i", "link", F.get(F.col("badges"), F.col("i")).alias("badge")
    )


def lookup_card_status(pages: DataFrame) -> DataFrame:
    """Link i paired with the optional badge of card i + 1 (a site whose badge markup
    sits in the following sibling card)."""
    cards = pages.where(F.col("is_index")).select(
        "crawl_id", F.col("url").alias("page_url"), "cards"
    )
    return cards.select(
        "crawl_id", "page_url", "cards", F.posexplode(F.transform("cards", lambda c: c["link"])).alias("i", "link")
    ).select(
        "crawl_id", "page_url", "i", "link",
        F.get(F.col("cards"), F.col("i") + 1)["status_raw"].alias("badge"),
    )


