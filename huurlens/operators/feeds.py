"""JSON feed operators: records, typed leaves, filter specs, paged windows and detail pairing.

Feed leaves arrive quoted or bare (``"7"`` and ``7``), as ``0``, ``""``, ``false`` or
``"n.v.t."``.  Records are kept as Variant values so each leaf is typed where it is
used and JSON ``0`` stays distinguishable from the string ``"0"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huurlens.functions.text import ustrip
from huurlens.sources.responses import is_json, latest_per_url, usable

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def feed_page_no(url: Column) -> Column:
    """``pageNumber`` inside the URL's ``page`` parameter (URL-decoded JSON), else 0."""
    raw = F.regexp_extract(url, r"[?&]page=([^&#]*)", 1)
    decoded = F.try_url_decode(F.nullif(raw, F.lit("")))
    number = F.get_json_object(decoded, "$.pageNumber").try_cast("int")
    return F.coalesce(number, F.lit(0))


def feed_records(responses: DataFrame, latest: bool = False) -> DataFrame:
    """One row per element of every usable JSON feed response.

    The record array is ``objects``, else ``values``, else the body when it is an array.
    Adds ``page_no`` (from the URL), ``pos`` (0-based) and ``rec`` (the element as a
    Variant); ``record`` (JSON text) is derived by :func:`with_record_text`.
    Bodies that do not parse give no rows.  With ``latest`` only the latest capture
    per crawl and URL is read.
    """
    feeds = usable(responses).where(is_json()).select(
        "response_id", "source", "crawl_id", "url", "fetched_at", "body"
    )
    if latest:
        feeds = latest_per_url(feeds)
    else:
        feeds = feeds.dropDuplicates(["response_id"])
    keys = ["response_id", "source", "crawl_id", "url", "fetched_at"]
    # Parse each body once; the record array and the page total are read from that one
    # Variant before the explode, so no exploded row carries or re-parses the body.
    docs = feeds.select(*keys, F.try_parse_json(F.col("body")).alias("doc"))
    arr = F.coalesce(
        F.try_variant_get(F.col("doc"), "$.objects", "array<variant>"),
        F.try_variant_get(F.col("doc"), "$.values", "array<variant>"),
        F.try_variant_get(F.col("doc"), "$", "array<variant>"),
    )
    arrays = docs.select(
        *keys, arr.alias("arr"), F.try_variant_get(F.col("doc"), "$.page.totalItems", "int").alias("total_items")
    )
    return arrays.select(
        *keys,
        feed_page_no(F.col("url")).alias("page_no"),
        "total_items",
        F.size("arr").alias("n_records"),
        F.posexplode("arr").alias("pos", "rec"),
    )


def with_record_text(records: DataFrame) -> DataFrame:
    return records.withColumn("record", F.to_json(F.col("rec")))


def leaf_type(rec: Column, path: str) -> Column:
    """Variant type name of a leaf (``STRING``, ``BIGINT``, ``VOID`` ...), null when absent."""
    return F.schema_of_variant(F.try_variant_get(rec, path, "variant"))


def leaf_str(rec: Column, path: str) -> Column:
    return F.try_variant_get(rec, path, "string")


def is_falsy(rec: Column, path: str) -> Column:
    """JSON ``0``, ``""``, ``false`` and ``null`` (or a missing key); the string ``"0"`` is not."""
    t = leaf_type(rec, path)
    s = leaf_str(rec, path)
    return (
        t.isNull()
        | (t == "VOID")
        | ((t == "STRING") & (s == ""))
        | ((t == "BOOLEAN") & (s == "false"))
        | (t.rlike(_NUMERIC_TYPES) & (F.try_variant_get(rec, path, "double") == 0))
    )


def leaf_int(rec: Column, path: str, falsy_null: bool = True) -> Column:
    """An integer leaf, quoted or bare; falsy values give null when ``falsy_null``."""
    s = ustrip(leaf_str(rec, path))
    num = F.when(s.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), s.try_cast("decimal(20,4)").cast("int"))
    return F.when(~is_falsy(rec, path), num) if falsy_null else num


def leaf_double(rec: Column, path: str) -> Column:
    return ustrip(leaf_str(rec, path)).try_cast("double")


def leaf_decimal(rec: Column, path: str) -> Column:
    """A money leaf as decimal(10,2); falsy values give null."""
    return F.when(~is_falsy(rec, path), ustrip(leaf_str(rec, path)).try_cast("decimal(10,2)"))


def bad_number(rec: Column, path: str) -> Column:
    """A present, non-falsy leaf that is not a number (``n.v.t.``, ``onbekend``)."""
    s = ustrip(leaf_str(rec, path))
    return ~is_falsy(rec, path) & s.isNotNull() & s.try_cast("double").isNull()


def truthy(rec: Column, path: str) -> Column:
    """Python truthiness of a JSON leaf: non-empty strings, lists and objects, non-zero numbers."""
    t = leaf_type(rec, path)
    empty_container = (t.startswith("ARRAY") | t.startswith("OBJECT")) & (
        F.to_json(F.try_variant_get(rec, path, "variant")).isin("[]", "{}")
    )
    return ~is_falsy(rec, path) & ~F.coalesce(empty_container, F.lit(False))


ID_PATHS = ("$.id", "$.object_code", "$.house_id", "$.data.id")


def record_id(rec: Column) -> Column:
    return F.coalesce(*[leaf_str(rec, p) for p in ID_PATHS])


def feed_values_typed(records: DataFrame) -> DataFrame:
    """Typed leaves of every record: id, price, surface, rooms, coordinates, bad numbers."""
    r = F.col("rec")
    price_paths = ("$.price", "$.rent_price", "$.data.price")
    surface_paths = ("$.oppervlakte", "$.surface", "$.data.surface")
    rooms_paths = ("$.rooms", "$.data.counts.total_rooms", "$.filters.rooms_amount")
    lat_paths = ("$.lat", "$.data.locality.lat")
    lon_paths = ("$.lng", "$.lon", "$.data.locality.lng")

    def pick(paths, fn):
        present = [leaf_type(r, p).isNotNull() for p in paths]
        expr = None
        for p, has in zip(paths, present):
            expr = F.when(has, fn(r, p)) if expr is None else expr.when(has, fn(r, p))
        return expr

    cost_paths = ("$.forsale_service_costs", "$.data.financials.forsale_service_costs")
    numeric = [*price_paths, *surface_paths, *rooms_paths, *cost_paths, *lat_paths, *lon_paths]
    bad = F.lit(False)
    for p in numeric:
        bad = bad | F.coalesce(bad_number(r, p), F.lit(False))
    return records.select(
        "response_id", "pos",
        record_id(r).alias("record_id"),
        pick(price_paths, leaf_int).alias("price"),
        pick(surface_paths, leaf_int).alias("surface"),
        pick(rooms_paths, leaf_int).alias("rooms"),
        pick(lat_paths, leaf_double).alias("lat"),
        pick(lon_paths, leaf_double).alias("lon"),
        bad.alias("bad_number"),
    )


# Operators of a filter spec item: field, operator, value.
SPEC_OPERATORS = ("EQ", "NE", "NIN", "GTE")


def spec_predicate(rec: Column, field: str, op: str, value) -> Column:
    """One ``{field, operator, value}`` item as a predicate; ``*`` means no constraint.

    A null or missing field fails EQ and GTE and passes NE and NIN.
    """
    if value == "*":
        return F.lit(True)
    path = "$." + field
    text = leaf_str(rec, path)
    if op == "EQ":
        return F.coalesce(text == F.lit(str(value)), F.lit(False))
    if op == "NE":
        return F.coalesce(text != F.lit(str(value)), F.lit(True))
    if op == "NIN":
        values = [str(v) for v in (value if isinstance(value, (list, tuple)) else [value])]
        return F.coalesce(~text.isin(values), F.lit(True))
    if op == "GTE":
        num = ustrip(text).try_cast("double")
        return F.coalesce(num >= F.lit(float(value)), F.lit(False))
    raise ValueError(f"unknown operator {op!r}")


DEFAULT_SPEC = [
    ("data.tmp_label", "NE", "Verhuurd"),
    ("data.price", "GTE", 1000),
    ("data.tmp_interior", "NIN", ["Kaal"]),
]


def filter_feed_spec(records: DataFrame, spec=DEFAULT_SPEC) -> DataFrame:
    """Records for which every item of the ANDed spec holds."""
    cond = F.lit(True)
    for field, op, value in spec:
        cond = cond & spec_predicate(F.col("rec"), field, op, value)
    return records.where(cond)


def feed_window(records: DataFrame, offset: int = 0, size: int = 100, max_pages: int = 2) -> DataFrame:
    """A slice of a paged feed in feed order, per crawl.

    Records are numbered from 1 by (page_no, pos).  Page n > 0 counts only when the
    total on page 0 exceeds the records of the pages before it; rows
    ``offset+1 .. offset+size*max_pages`` are kept.  Each page's latest capture is used
    (pass records built with ``latest=True``).
    """
    page0 = records.where(F.col("page_no") == 0).select(
        "crawl_id", F.col("total_items").alias("total0"), F.col("n_records").alias("n0")
    ).dropDuplicates(["crawl_id"])
    with_total = records.join(page0, "crawl_id", "left")
    counted = with_total.where(
        (F.col("page_no") == 0)
        | ((F.col("page_no") < max_pages) & (F.col("total0") > F.col("n0") * F.col("page_no")))
    )
    w = Window.partitionBy("crawl_id").orderBy("page_no", "pos")
    numbered = counted.withColumn("row_no", F.row_number().over(w))
    return numbered.where((F.col("row_no") > offset) & (F.col("row_no") <= offset + size * max_pages))


def first_record_per_url(records: DataFrame, url_col: Column) -> DataFrame:
    """The first record in feed order (page_no, pos) for each crawl and record URL."""
    w = Window.partitionBy("crawl_id", "rec_url").orderBy("page_no", "pos", "response_id")
    return (
        records.withColumn("rec_url", url_col)
        .where(F.col("rec_url").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
