"""Table schemas of the response store and of the typed listing output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("crawl_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("request_body", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SITE_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("agency", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("allowed_domains", T.ArrayType(T.StringType())),
        T.StructField("layout", T.StringType()),
        T.StructField("discovery", T.StringType()),
        T.StructField("status_at", T.StringType()),
        T.StructField("price_style", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("max_feed_pages", T.IntegerType()),
        T.StructField("detail_base", T.StringType()),
    ]
)

CRAWLS_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("resumes", T.StringType()),
        T.StructField("agent", T.StringType()),
    ]
)

START_URLS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("crawl_id", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# The 29 raw text columns of the huurplein CSV export, in header order.
RAW_EXPORT_COLUMNS = [
    "acceptance", "backyard_area", "bathroom_amenities", "contents", "energy_label",
    "garden", "garden_location", "heating", "hot_water", "house_number", "images",
    "insulation", "living_area", "location", "number_of_bathrooms", "number_of_floors",
    "number_of_rooms", "offered_since", "parking", "place", "price", "rental_agreement",
    "specifically", "status", "storage_space", "street", "type_of_construction",
    "type_of_house", "zipcode",
]

HOUSE_EXPORTS_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_EXPORT_COLUMNS]
)

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("streetnr", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("livingsurface", T.IntegerType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("photos", T.ArrayType(T.StringType())),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("last_crawl_id", T.StringType()),
    ]
)

ARCHIVED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "archived_pages": ARCHIVED_PAGES_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "site_profiles": SITE_PROFILES_SCHEMA,
    "crawls": CRAWLS_SCHEMA,
    "start_urls": START_URLS_SCHEMA,
    "house_exports": HOUSE_EXPORTS_SCHEMA,
    "published_listings": PUBLISHED_SCHEMA,
}

# The typed listing record, in output order.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("source", T.StringType()),
    ("crawl_id", T.StringType()),
    ("id", T.StringType()),
    ("url", T.StringType()),
    ("status", T.StringType()),
    ("title", T.StringType()),
    ("street", T.StringType()),
    ("streetnr", T.StringType()),
    ("zipcode", T.StringType()),
    ("city", T.StringType()),
    ("price", T.IntegerType()),
    ("livingsurface", T.IntegerType()),
    ("rooms", T.IntegerType()),
    ("bedrooms", T.IntegerType()),
    ("bathrooms", T.IntegerType()),
    ("totalvolume", T.IntegerType()),
    ("totalfloors", T.IntegerType()),
    ("propertytype", T.StringType()),
    ("description", T.StringType()),
    ("photos", T.ArrayType(T.StringType())),
    ("construction_type", T.StringType()),
    ("construction_year", T.IntegerType()),
    ("deposit", T.IntegerType()),
    ("servicecosts", T.DecimalType(10, 2)),
    ("furnishedstate", T.StringType()),
    ("energylabel", T.StringType()),
    ("parking", T.IntegerType()),
    ("availablefromdate", T.StringType()),
    ("available_from", T.DateType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("countryid", T.IntegerType()),
]
LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
LISTING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LISTING_FIELDS])

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("crawl_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)


def project_listing(df: DataFrame, mapping: dict[str, Column], extra=()) -> DataFrame:
    """Select the listing schema from ``df``: mapped expressions, constants, typed nulls.

    Unknown target fields fail here, when the plan is built, not at run time.
    ``countryid`` is 1 and ``status`` is ``available`` unless mapped.  ``extra`` names
    input columns carried after the listing fields.
    """
    unknown = set(mapping) - set(LISTING_COLUMNS)
    if unknown:
        raise ValueError(f"not listing fields: {sorted(unknown)}")
    defaults = {"countryid": F.lit(1), "status": F.lit("available")}
    cols = []
    for name, dtype in LISTING_FIELDS:
        expr = mapping.get(name, defaults.get(name))
        if expr is None:
            expr = F.col(name) if name in ("source", "crawl_id") else F.lit(None)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols, *[F.col(e) for e in extra])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` (missing ones as typed nulls)."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
