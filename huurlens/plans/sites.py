"""Site jobs: from the response store to typed listings and rejects.

All HTML sites run as one plan.  Their differences are data (``site_profiles`` plus
``profiles.SITE_RULES``), joined onto the pages as columns, so a job over twelve
sites costs the same shuffles as a job over one.  Every step is keyed by
``(source, crawl_id)``: many sites and captures run together.

Pipeline for HTML sites::

    usable HTML responses → one parse per page → latest capture per crawl and URL
      → walk index pages (one page / next links / page range / numbered pages)
      → stop rules → cards → availability on the card → canonical links
      → allowed domains → once per crawl → stored detail page (join on URL)
      → availability on the detail page → fields → listings | rejects
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huurlens.functions.address import split_address_comma, split_address_line, split_street
from huurlens.functions.numbers import (
    first_int,
    parse_bedrooms,
    parse_costs,
    parse_measure,
    parse_price,
    parse_year,
)
from huurlens.functions.text import (
    available_from_date,
    available_from_text,
    clean_label,
    collapse_ws,
    description_text,
    furnished_flag,
    is_rented,
    normalize_status,
    ustrip,
)
from huurlens.functions.urls import canonical_url, gallery_urls, host_allowed, same_path, url_host
from huurlens.operators.extract import with_unread
from huurlens.operators.pages import html_pages, index_cards, remap_crawls
from huurlens.operators.walks import (
    page_status_counts,
    stop_at_rented_page,
    take_until_empty_page,
    walk_next_links,
    walk_page_range,
)
from huurlens.plans.profiles import HTML_SITES, RULES_DDL, SITE_RULES, rules_rows
from huurlens.schema import LISTING_COLUMNS, project_listing
from huurlens.session import cut_lineage
from huurlens.sources.responses import read_profiles, read_start_urls, scan_responses, usable


@dataclass
class SiteOutput:
    """Listings and rejects of a site job."""

    listings: DataFrame
    rejects: DataFrame

    def only(self, *columns: str) -> SiteOutput:
        """The same output with just these columns of the listings."""
        return SiteOutput(self.listings.select(*columns), self.rejects)


def _rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rules_rows(), RULES_DDL)


def site_config(spark: SparkSession, base: str, sources) -> DataFrame:
    """``site_profiles`` rows of ``sources`` with their rules, written once so that Spark knows their size."""
    prof = read_profiles(spark, base).where(F.col("source").isin(list(sources)))
    return cut_lineage(prof.join(_rules(spark), "source", "left"), "site-config")


def with_clean_pairs(df: DataFrame) -> DataFrame:
    """Add ``cpairs``: labels stripped of white space and a trailing colon, values collapsed.

    Computed once per page so the label lookups below are plain comparisons.
    """
    return df.withColumn(
        "cpairs",
        F.transform(
            F.col("pairs"),
            lambda p: F.struct(clean_label(p["label"]).alias("label"), collapse_ws(p["value"]).alias("value")),
        ),
    )


def label_value(label: str) -> Column:
    """The first value (white space collapsed) whose label equals ``label``; null when the
    page has no such label.  Needs the ``cpairs`` column of :func:`with_clean_pairs`."""
    return F.get(F.filter(F.col("cpairs"), lambda p: p["label"] == F.lit(label)), 0)["value"]


def label_value_col(label: Column) -> Column:
    return F.get(F.filter(F.col("cpairs"), lambda p: p["label"] == label), 0)["value"]


def embedded_state(body: Column, variable: str = "LISTING_STATE") -> Column:
    """The JSON text assigned to ``window.<variable>`` in a script, else null."""
    found = F.regexp_extract(body, r"(?s)window\." + variable + r"\s*=\s*(\{.*?\})\s*;\s*</script>", 1)
    return F.nullif(found, F.lit(""))


def page_totals(spark: SparkSession, base: str, sources, crawl_map: DataFrame | None = None) -> DataFrame:
    """Per crawl, the page total of the latest start-page capture (null when missing)."""
    starts = remap_crawls(read_start_urls(spark, base).where(F.col("source").isin(list(sources))), crawl_map)
    resp = usable(scan_responses(spark, base).where(F.col("source").isin(list(sources))))
    resp = remap_crawls(resp, crawl_map)
    start_pages = resp.join(
        starts.select("source", "crawl_id", F.col("url")), ["source", "crawl_id", "url"], "left_semi"
    ).select("response_id", "source", "crawl_id", "url", "fetched_at", embedded_state(F.col("body")).alias("state"))
    w = Window.partitionBy("crawl_id", "url").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    latest = start_pages.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.select(
        "source", "crawl_id", F.col("url").alias("start_url"),
        F.get_json_object("state", "$.preload_data.settings.pager.total_pages").try_cast("int").alias("total_pages"),
    )


def walked_pages(
    spark: SparkSession, base: str, pages: DataFrame, profiles: DataFrame, crawl_map: DataFrame | None = None
) -> DataFrame:
    """Index pages each crawl reaches, numbered in walk order, with the stop rules applied.

    Returns source, crawl_id, page_no, url, response_id of the kept pages.
    """
    prof = profiles.select("source", "discovery", "next_rule", "stop_rule").collect()
    by_mode: dict[str, list[str]] = {}
    for row in prof:
        by_mode.setdefault(row["discovery"], []).append(row["source"])
    sources = [r["source"] for r in prof]
    starts = remap_crawls(read_start_urls(spark, base).where(F.col("source").isin(sources)), crawl_map)
    index = pages.where(F.col("is_index"))
    parts = []
    if by_mode.get("one_index"):
        one = starts.where(F.col("source").isin(by_mode["one_index"]))
        parts.append(
            one.join(index.select("source", "crawl_id", "url", "response_id"), ["source", "crawl_id", "url"])
            .select("source", "crawl_id", F.lit(1).alias("page_no"), "url", "response_id")
        )
    if by_mode.get("next_walk"):
        srcs = by_mode["next_walk"]
        rules = profiles.select("source", "next_rule")
        walk_pages = index.where(F.col("source").isin(srcs)).join(rules, "source")
        parts.append(walk_next_links(walk_pages, starts.where(F.col("source").isin(srcs)), F.col("next_rule")))
    if by_mode.get("page_range"):
        srcs = by_mode["page_range"]
        totals = page_totals(spark, base, srcs, crawl_map)
        parts.append(walk_page_range(index.where(F.col("source").isin(srcs)), totals))
    if by_mode.get("paged_param"):
        srcs = by_mode["paged_param"]
        parts.append(
            take_until_empty_page(index.where(F.col("source").isin(srcs)), starts.where(F.col("source").isin(srcs)))
            .drop("n_cards")
        )
    if not parts:
        return spark.createDataFrame([], "source string, crawl_id string, page_no int, url string, response_id bigint")
    walked = parts[0]
    for p in parts[1:]:
        walked = walked.unionByName(p)
    walked = cut_lineage(walked, "walked")  # listings and rejects use it several times; pages are walked once

    cards = index_cards(pages)
    stop = profiles.select("source", "stop_rule")
    counts = page_status_counts(
        walked.join(stop, "source"), cards, exact_rented=F.col("stop_rule") == "all_rented_exact"
    )
    counts = counts.join(stop, "source")
    rule_all_rented = F.col("stop_rule").isin("all_rented", "all_rented_exact")
    flagged = counts.withColumn(
        "all_rented",
        F.when(rule_all_rented, F.col("all_rented"))
        .when(F.col("stop_rule") == "empty_page", F.col("n_links") == 0)
        .otherwise(F.lit(False)),
    )
    kept = stop_at_rented_page(flagged).select("crawl_id", "page_no")
    return walked.join(kept, ["crawl_id", "page_no"], "left_semi")


def followed_links(pages: DataFrame, walked: DataFrame, profiles: DataFrame) -> DataFrame:
    """Detail links of kept cards: canonical, on an allowed host, once per crawl.

    Card availability: ``card`` badges by the status rule, ``marker`` cards with class
    ``AVAILABLE``; other sites follow every card and decide on the detail page.
    """
    cards = index_cards(pages).join(walked.select("response_id", "page_no"), "response_id")
    prof = profiles.select("source", "status_at", "allowed_domains")
    cards = cards.join(prof, "source")
    keep = (
        F.when(F.col("status_at") == "card", ~is_rented(F.col("status_raw")))
        .when(F.col("status_at") == "marker", F.coalesce(F.col("available_mark"), F.lit(False)))
        .otherwise(F.lit(True))
    )
    # Written before the URL is used: each later use would work it out again, and listings and rejects both follow the links.
    links = cut_lineage(cards.where(keep).select(
        "source", "crawl_id", "page_no", "pos", "allowed_domains",
        canonical_url(F.col("page_url"), F.col("link")).alias("url"),
    ), "links")
    links = links.where(host_allowed(url_host(F.col("url")), F.col("allowed_domains")))
    return links.groupBy("source", "crawl_id", "url").agg(
        F.min(F.struct("page_no", "pos")).alias("first")
    ).select("source", "crawl_id", "url", F.col("first.page_no").alias("page_no"), F.col("first.pos").alias("pos"))


def detail_fields(df: DataFrame) -> DataFrame:
    """Typed fields of detail pages from their raw extracted values (all sites' rules)."""
    df = with_clean_pairs(df).withColumn("f_description", description_text(F.col("paragraphs")))
    description = F.col("f_description")
    title = ustrip(F.col("title"))
    street = split_street(title)
    comma = split_address_comma(ustrip(F.col("address")))
    tokens_rule = split_address_line(ustrip(F.col("address")))
    use_tokens = F.col("city_rule") == "tokens"
    specs = label_value("Specificaties")
    availability = label_value("Beschikbaarheid")
    return df.select(
        "*",
        title.alias("f_title"),
        street["street"].alias("f_street"),
        street["streetnr"].alias("f_streetnr"),
        F.when(use_tokens, tokens_rule["zipcode"]).otherwise(comma["zipcode"]).alias("f_zipcode"),
        F.when(use_tokens, tokens_rule["city"]).otherwise(comma["city"]).alias("f_city"),
        parse_price(F.col("price_text"), F.col("price_style")).alias("f_price"),
        parse_measure(label_value("Woonoppervlakte")).alias("f_livingsurface"),
        parse_measure(label_value("Inhoud")).alias("f_totalvolume"),
        first_int(label_value("Aantal kamers")).alias("f_rooms"),
        F.coalesce(parse_bedrooms(label_value("Aantal kamers")), first_int(label_value("Slaapkamers"))).alias(
            "f_bedrooms"
        ),
        first_int(label_value("Badkamers")).alias("f_bathrooms"),
        first_int(label_value("Woonlagen")).alias("f_totalfloors"),
        parse_year(label_value("Bouwjaar")).alias("f_construction_year"),
        label_value_col(F.col("propertytype_label")).alias("f_propertytype"),
        label_value("Soort bouw").alias("f_construction_type"),
        label_value("Energielabel").alias("f_energylabel"),
        available_from_text(availability).alias("f_availablefromdate"),
        available_from_date(availability).alias("f_available_from"),
        furnished_flag(specs, description).alias("f_furnishedstate"),
        F.when(label_value("Parkeren").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("f_parking"),
        parse_costs(label_value("Borg")).alias("f_deposit"),
        parse_costs(label_value("Servicekosten")).cast("decimal(10,2)").alias("f_servicecosts"),
        ustrip(F.col("lat_text")).try_cast("double").alias("f_lat"),
        ustrip(F.col("lon_text")).try_cast("double").alias("f_lon"),
        gallery_urls(F.col("gallery"), F.col("url")).alias("f_photos"),
    )


def _site_field(name: str, fields_by_source: dict[str, tuple[str, ...]]) -> Column:
    holders = [s for s, fs in fields_by_source.items() if name in fs]
    value = F.col(f"f_{name}")
    if not holders:
        return F.lit(None)
    return F.when(F.col("source").isin(holders), value)


DETAIL_COLUMNS = [
    "crawl_id", "url", "response_id", "final_url", "fetched_at", "title", "address", "price_text", "status_text",
    "lat_text", "lon_text", "pairs", "gallery", "paragraphs",
]
PAGE_FIELDS = [
    "is_index", "cards", "next_hrefs", "volgende_hrefs", "pagination_hrefs", "title", "address", "price_text",
    "status_text", "lat_text", "lon_text", "pairs", "gallery", "paragraphs",
]
CONFIG_COLUMNS = ["source", "status_at", "price_style", "city_rule", "price_rejects", "propertytype_label"]


def detail_listings(detail: DataFrame, sources, keep: tuple[str, ...] = ()) -> SiteOutput:
    """The record rules of HTML sites: from parsed detail pages (with their site's config
    columns) to listings and rejects.  Used by the batch jobs and the stream alike.

    Pages whose status (``detail``) or price cell (``price_cell``) says rented drop;
    a missing title, or an unparseable price where the site rejects it, sends the
    page to rejects.  ``keep`` names extra columns carried onto the listings.
    """
    available = (
        F.when(F.col("status_at") == "detail", normalize_status(F.col("status_text")) == "available")
        .when(F.col("status_at") == "price_cell", F.coalesce(ustrip(F.col("price_text")) != "- verhuurd -", F.lit(True)))
        .otherwise(F.lit(True))
    )
    typed = detail_fields(detail.where(available))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("f_title").isNull() | (F.col("f_title") == ""), F.lit("missing title")),
            F.when(F.col("price_rejects") & F.col("f_price").isNull(), F.lit("unparseable price")),
        )
    )
    typed = typed.withColumn("reasons", reasons)
    fields_by_source = {s: SITE_RULES[s].fields for s in sources}
    mapping = {
        "id": F.col("url"),
        "url": F.col("url"),
        "title": F.col("f_title"),
        "street": F.col("f_street"),
        "streetnr": F.col("f_streetnr"),
        "city": F.col("f_city"),
        "price": F.col("f_price"),
        "livingsurface": F.col("f_livingsurface"),
        "description": F.col("f_description"),
        "photos": F.col("f_photos"),
    }
    for name in LISTING_COLUMNS:
        if name not in mapping and name not in ("source", "crawl_id", "status", "countryid"):
            mapping[name] = _site_field(name, fields_by_source)
    listings = project_listing(typed.where(F.size("reasons") == 0), mapping, extra=keep)
    rejects = typed.where(F.size("reasons") > 0).select("source", "crawl_id", "url", "reasons")
    return SiteOutput(listings, rejects)


def html_site_job(
    spark: SparkSession, base: str, sources=HTML_SITES, crawl_map: DataFrame | None = None, unused: Collection[str] = ()
) -> SiteOutput:
    """Listings and rejects of the HTML sites in ``sources``, as one plan.

    The page fields ``unused`` are not read; listing columns made of them are not to be used.
    """
    sources = [s for s in sources if s in HTML_SITES]
    profiles = site_config(spark, base, sources)
    fields = [f for f in PAGE_FIELDS if f not in unused]
    pages = cut_lineage(html_pages(spark, base, sources, crawl_map, profiles=profiles, fields=fields))
    walked = walked_pages(spark, base, pages, profiles, crawl_map)
    links = followed_links(pages, walked, profiles)
    detail = with_unread(pages, PAGE_FIELDS).select(*DETAIL_COLUMNS)
    joined = links.join(detail, ["crawl_id", "url"], "inner").where(same_path(F.col("final_url"), F.col("url"))).join(
        profiles.select(*CONFIG_COLUMNS), "source"
    )
    return detail_listings(joined, sources)
