"""Feed site jobs: JSON feed records (optionally completed from detail pages) to listings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huurlens.functions.address import normalize_zipcode, split_address_line, split_street
from huurlens.functions.numbers import parse_measure, parse_year
from huurlens.functions.text import (
    available_from_date,
    available_from_text,
    collapse_ws,
    description_text,
    furnished_flag,
    is_rented,
    ustrip,
)
from huurlens.functions.urls import gallery_urls, unescape_slashes
from huurlens.operators.feeds import (
    feed_records,
    feed_window,
    first_record_per_url,
    is_falsy,
    leaf_decimal,
    leaf_double,
    leaf_int,
    leaf_str,
    record_id,
    truthy,
)
from huurlens.operators.extract import with_unread
from huurlens.operators.pages import html_pages, remap_crawls
from huurlens.plans.sites import SiteOutput, label_value, with_clean_pairs
from huurlens.schema import project_listing
from huurlens.sources.responses import is_json, read_profiles, scan_responses, usable

def _rec() -> Column:
    """The feed record (Variant) column."""
    return F.col("rec")


def _feed_rows(spark: SparkSession, base: str, source: str, crawl_map: DataFrame | None) -> DataFrame:
    resp = scan_responses(spark, base).where(F.col("source") == source)
    return remap_crawls(resp, crawl_map)


def unparseable_feeds(responses: DataFrame) -> DataFrame:
    """Usable JSON responses whose body is not JSON, as rejects keyed by the response URL."""
    bad = usable(responses).where(is_json() & F.try_parse_json(F.col("body")).isNull())
    return bad.select(
        "source", "crawl_id", "url", F.array(F.lit("unparseable feed body")).alias("reasons")
    ).dropDuplicates(["source", "crawl_id", "url"])


def _detail_base(spark: SparkSession, base: str, source: str) -> str:
    row = read_profiles(spark, base).where(F.col("source") == source).select("detail_base").first()
    if row is None:
        raise ValueError(f"unknown source {source!r}")
    return row["detail_base"]


def _contains_text(rec: Column, path: str, needle: str) -> Column:
    """Whether a leaf, text or list, contains ``needle`` (case-sensitive)."""
    return F.coalesce(F.to_json(F.try_variant_get(rec, path, "variant")).contains(needle), F.lit(False))


def _details(spark: SparkSession, base: str, source: str, crawl_map: DataFrame | None, unused: Collection[str]) -> DataFrame:
    fields = ["address", "pairs", "paragraphs", "gallery"]
    pages = html_pages(spark, base, [source], crawl_map, fields=[f for f in fields if f not in unused])
    return with_unread(pages, fields).select(
        "crawl_id", F.col("url").alias("rec_url"), "address", "pairs", "paragraphs", "gallery",
        F.col("response_id").alias("detail_response_id"), F.col("url").alias("page_url"),
    )


def meerwonen_job(
    spark: SparkSession, base: str, crawl_map: DataFrame | None = None, source="meerwonen", unused: Collection[str] = ()
) -> SiteOutput:
    """Records with status ``Beschikbaar`` and first type ``huur``, completed by their detail page."""
    resp = _feed_rows(spark, base, source, crawl_map)
    records = feed_records(resp, latest=True)
    kept = records.where(
        F.coalesce(leaf_str(_rec(), "$.status") == "Beschikbaar", F.lit(False))
        & F.coalesce(leaf_str(_rec(), "$.filters.type[0]") == "huur", F.lit(False))
    )
    first = first_record_per_url(kept, leaf_str(_rec(), "$.url"))
    joined = first.join(_details(spark, base, source, crawl_map, unused), ["crawl_id", "rec_url"], "inner")
    description = description_text(F.col("paragraphs"))
    listings = project_listing(
        joined,
        {
            "id": record_id(_rec()),
            "url": F.col("rec_url"),
            "title": ustrip(leaf_str(_rec(), "$.title")),
            "street": ustrip(leaf_str(_rec(), "$.street")),
            "streetnr": ustrip(leaf_str(_rec(), "$.housenumber")),
            "zipcode": normalize_zipcode(leaf_str(_rec(), "$.zipcode")),
            "city": ustrip(leaf_str(_rec(), "$.place")),
            "price": leaf_int(_rec(), "$.price", falsy_null=False),
            "rooms": leaf_int(_rec(), "$.rooms", falsy_null=False),
            "livingsurface": leaf_int(_rec(), "$.oppervlakte", falsy_null=False),
            "lat": leaf_double(_rec(), "$.lat"),
            "lon": leaf_double(_rec(), "$.lng"),
            "furnishedstate": F.when(_contains_text(_rec(), "$.specifications", "Gemeubileerd"), F.lit("furnished")),
            "photos": F.coalesce(F.try_variant_get(_rec(), "$.gallery", "array<string>"), F.array().cast("array<string>")),
            "description": description,
        },
    )
    return SiteOutput(listings, unparseable_feeds(resp))


def waddenhuur_job(
    spark: SparkSession, base: str, crawl_map: DataFrame | None = None, source="waddenhuur", unused: Collection[str] = ()
) -> SiteOutput:
    """Records ``beschikbaar`` and ``per maand``, completed by their detail page."""
    resp = _feed_rows(spark, base, source, crawl_map)
    records = feed_records(resp, latest=True)
    kept = records.where(
        F.coalesce(leaf_str(_rec(), "$.availability_status") == "beschikbaar", F.lit(False))
        & F.coalesce(leaf_str(_rec(), "$.rent_condition") == "per maand", F.lit(False))
    )
    first = first_record_per_url(kept, leaf_str(_rec(), "$.url"))
    joined = with_clean_pairs(first.join(_details(spark, base, source, crawl_map, unused), ["crawl_id", "rec_url"], "inner"))
    title = ustrip(leaf_str(_rec(), "$.short_title"))
    street = split_street(title)
    address = split_address_line(ustrip(F.col("address")))
    description = description_text(F.col("paragraphs"))
    listings = project_listing(
        joined,
        {
            "id": record_id(_rec()),
            "url": F.col("rec_url"),
            "title": title,
            "street": street["street"],
            "streetnr": street["streetnr"],
            "zipcode": address["zipcode"],
            "city": address["city"],
            "price": leaf_int(_rec(), "$.rent_price", falsy_null=False),
            "bedrooms": leaf_int(_rec(), "$.amount_of_bedrooms", falsy_null=False),
            "rooms": leaf_int(_rec(), "$.filters.rooms_amount", falsy_null=False),
            "lat": leaf_double(_rec(), "$.lat"),
            "lon": leaf_double(_rec(), "$.lng"),
            "livingsurface": parse_measure(label_value("Woonoppervlakte")),
            "totalvolume": parse_measure(label_value("Inhoud")),
            "construction_year": parse_year(label_value("Bouwjaar")),
            "construction_type": label_value("Soort bouw"),
            "propertytype": label_value("Type woning"),
            "energylabel": label_value("Energielabel"),
            "furnishedstate": furnished_flag(label_value("Specificaties"), description),
            "description": description,
            "photos": gallery_urls(F.col("gallery"), F.col("page_url")),
        },
    )
    return SiteOutput(listings, unparseable_feeds(resp))


def _bad_double(path: str) -> Column:
    s = ustrip(leaf_str(_rec(), path))
    return s.isNotNull() & (s != "") & s.try_cast("double").isNull()


def _bad_decimal(path: str) -> Column:
    s = ustrip(leaf_str(_rec(), path))
    return ~is_falsy(_rec(), path) & s.isNotNull() & s.try_cast("decimal(10,2)").isNull()


def html_to_plain(c: Column) -> Column:
    """Feed HTML descriptions as plain text: paragraphs on their own lines, tags removed."""
    s = F.regexp_replace(c, r"(?i)</p>\s*<p[^>]*>", "\n\n")
    s = F.regexp_replace(s, r"(?i)<br\s*/?>", "\n")
    s = F.regexp_replace(s, r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        s = F.replace(s, F.lit(entity), F.lit(char))
    return ustrip(s)


def polderhuis_job(spark: SparkSession, base: str, crawl_map: DataFrame | None = None, source="polderhuis") -> SiteOutput:
    """First two feed pages (200 records at most), records not rented, flattened."""
    resp = _feed_rows(spark, base, source, crawl_map)
    records = feed_window(feed_records(resp, latest=True), offset=0, size=100, max_pages=2)
    out = polderhuis_records(records, _detail_base(spark, base, source))
    return SiteOutput(out.listings, out.rejects.unionByName(unparseable_feeds(resp)))


def polderhuis_records(records: DataFrame, detail_base: str, keep=()) -> SiteOutput:
    """Record rules of the paged feed: not rented by ``tmp_label``, flattened; unparseable
    coordinates reject the record."""
    kept = records.where(~is_rented(leaf_str(_rec(), "$.data.tmp_label")))
    d = "$.data."
    year_text = leaf_str(_rec(), d + "construction.buildyear")
    typed = kept.select(
        "*",
        F.array_compact(
            F.array(
                F.when(_bad_double(d + "locality.lat"), F.lit("unparseable lat")),
                F.when(_bad_double(d + "locality.lng"), F.lit("unparseable lon")),
            )
        ).alias("reasons"),
    )
    description = html_to_plain(leaf_str(_rec(), d + "description"))
    available = leaf_str(_rec(), d + "available_at")
    listings = project_listing(
        typed.where(F.size("reasons") == 0),
        {
            "id": leaf_str(_rec(), d + "id"),
            "url": F.concat(F.lit(detail_base), leaf_str(_rec(), d + "url")),
            "title": ustrip(leaf_str(_rec(), d + "tmp_streetAddress")),
            "street": ustrip(leaf_str(_rec(), d + "locality.street")),
            "streetnr": ustrip(leaf_str(_rec(), d + "locality.number")),
            "zipcode": normalize_zipcode(leaf_str(_rec(), d + "locality.zipcode")),
            "city": ustrip(leaf_str(_rec(), d + "locality.city")),
            "price": leaf_int(_rec(), d + "price"),
            "rooms": leaf_int(_rec(), d + "counts.total_rooms"),
            "livingsurface": leaf_int(_rec(), d + "surface"),
            "totalvolume": leaf_int(_rec(), d + "area_totals.volume_total"),
            "bedrooms": leaf_int(_rec(), d + "counts.num_bedrooms"),
            "bathrooms": leaf_int(_rec(), d + "counts.num_bathrooms"),
            "totalfloors": leaf_int(_rec(), d + "counts.num_livinglayers"),
            "deposit": leaf_int(_rec(), d + "financials.deposit"),
            "construction_year": F.when(~is_falsy(_rec(), d + "construction.buildyear"), parse_year(year_text)),
            "servicecosts": leaf_decimal(_rec(), d + "financials.forsale_service_costs"),
            "parking": F.when(truthy(_rec(), d + "parking.parkings"), F.lit(1)).otherwise(F.lit(0)),
            "lat": leaf_double(_rec(), d + "locality.lat"),
            "lon": leaf_double(_rec(), d + "locality.lng"),
            "propertytype": collapse_ws(leaf_str(_rec(), d + "property_type.property_type_1")),
            "energylabel": F.nullif(ustrip(leaf_str(_rec(), d + "climat_control.energy_label")), F.lit("")),
            "availablefromdate": available_from_text(available),
            "available_from": available_from_date(available),
            "furnishedstate": furnished_flag(leaf_str(_rec(), d + "tmp_interior"), description),
            "description": description,
            "photos": F.coalesce(
                F.transform(
                    F.try_variant_get(_rec(), d + "photos_middle", "array<variant>"),
                    lambda p: F.try_variant_get(p, "$.url", "string"),
                ),
                F.array().cast("array<string>"),
            ),
        },
        extra=keep,
    )
    rejects = typed.where(F.size("reasons") > 0).select(
        "source", "crawl_id", record_id(_rec()).alias("url"), "reasons"
    )
    return SiteOutput(listings, rejects)


def vestingrelo_job(spark: SparkSession, base: str, crawl_map: DataFrame | None = None, source="vestingrelo") -> SiteOutput:
    """The first 100 records of the POST feed in array order that are ``Beschikbaar``."""
    resp = _feed_rows(spark, base, source, crawl_map)
    records = feed_records(resp, latest=True)
    out = vestingrelo_records(records, _detail_base(spark, base, source))
    return SiteOutput(out.listings, out.rejects.unionByName(unparseable_feeds(resp)))


def vestingrelo_records(records: DataFrame, detail_base: str, keep=()) -> SiteOutput:
    """Record rules of the POST feed: the first 100 records of a response, ``Beschikbaar``
    only, URLs built from city, street and id; unparseable service costs reject."""
    kept = records.where(F.col("pos") < 100).where(F.coalesce(leaf_str(_rec(), "$.front_status") == "Beschikbaar", F.lit(False)))
    typed = kept.withColumn(
        "reasons",
        F.array_compact(F.array(F.when(_bad_decimal("$.forsale_service_costs"), F.lit("unparseable service costs")))),
    )
    city = ustrip(leaf_str(_rec(), "$.city"))
    street = ustrip(leaf_str(_rec(), "$.street"))
    hid = record_id(_rec())
    listings = project_listing(
        typed.where(F.size("reasons") == 0),
        {
            "id": hid,
            "url": F.concat(F.lit(detail_base), city, F.lit("/"), F.replace(street, F.lit(" "), F.lit("-")), F.lit("/"), hid),
            "title": F.lit(None),
            "street": street,
            "streetnr": ustrip(leaf_str(_rec(), "$.number")),
            "zipcode": normalize_zipcode(leaf_str(_rec(), "$.zipcode")),
            "city": city,
            "propertytype": ustrip(leaf_str(_rec(), "$.property_type_1")),
            "price": leaf_int(_rec(), "$.price"),
            "livingsurface": leaf_int(_rec(), "$.surface"),
            "rooms": leaf_int(_rec(), "$.rooms"),
            "bedrooms": leaf_int(_rec(), "$.bedrooms"),
            "bathrooms": leaf_int(_rec(), "$.bathrooms"),
            "servicecosts": leaf_decimal(_rec(), "$.forsale_service_costs"),
            "photos": F.coalesce(
                F.transform(F.try_variant_get(_rec(), "$.photos_all", "array<string>"), unescape_slashes),
                F.array().cast("array<string>"),
            ),
        },
        extra=keep,
    )
    rejects = typed.where(F.size("reasons") > 0).select("source", "crawl_id", hid.alias("url"), "reasons")
    return SiteOutput(listings, rejects)


FEED_JOBS = {
    "meerwonen": meerwonen_job,
    "waddenhuur": waddenhuur_job,
    "polderhuis": polderhuis_job,
    "vestingrelo": vestingrelo_job,
}
