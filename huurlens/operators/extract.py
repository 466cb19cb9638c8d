"""The one extraction pass over HTML pages (``mapInArrow``).

Every page is parsed exactly once per job.  The pass keeps the narrow key columns,
drops the body and adds the raw fields of ``html.read_page``.  Catalyst cannot push
filters or column pruning through ``mapInArrow``, so callers select the pages they
need (usable, HTML, the sources at hand) *before* calling :func:`parse_pages`.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huurlens.operators import html
from huurlens.operators.html import read_page

# The pass runs in Python workers.  Its code (this module and the stdlib-only HTML
# reader) travels with the task, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARD_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("link", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("status_raw", T.StringType()),
        T.StructField("available_mark", T.BooleanType()),
        T.StructField("has_verhuurd", T.BooleanType()),
        T.StructField("text", T.StringType()),  # of the whole card but its badge
    ]
)
PAIR_TYPE = T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])
CLASS_TYPE = T.StructType(
    [T.StructField("class_name", T.StringType()), T.StructField("value", T.StringType())]
)
GALLERY_TYPE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
STRINGS = T.ArrayType(T.StringType())

PAGE_FIELDS = T.StructType(
    [
        T.StructField("is_index", T.BooleanType()),
        T.StructField("cards", T.ArrayType(CARD_TYPE)),
        T.StructField("badges", STRINGS),
        T.StructField("next_hrefs", STRINGS),
        T.StructField("volgende_hrefs", STRINGS),
        T.StructField("pagination_hrefs", STRINGS),
        T.StructField("is_detail", T.BooleanType()),
        T.StructField("title", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("status_text", T.StringType()),
        T.StructField("lat_text", T.StringType()),
        T.StructField("lon_text", T.StringType()),
        T.StructField("pairs", T.ArrayType(PAIR_TYPE)),
        T.StructField("class_values", T.ArrayType(CLASS_TYPE)),
        T.StructField("has_gallery", T.BooleanType()),
        T.StructField("gallery", T.ArrayType(GALLERY_TYPE)),
        T.StructField("has_description", T.BooleanType()),
        T.StructField("paragraphs", STRINGS),
        T.StructField("heading", T.StringType()),
        T.StructField("description_md", T.StringType()),
    ]
)

KEY_COLUMNS = ["response_id", "source", "crawl_id", "url", "final_url", "http_status", "fetched_at"]


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.BooleanType):
        return pa.bool_()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.ArrayType):
        return pa.list_(_arrow_type(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dtype.fields])
    raise TypeError(dtype)


_PAGE_ARROW = {f.name: _arrow_type(f.dataType) for f in PAGE_FIELDS.fields}


def _read_batches(batches, keep: list[str], whole: bool, fields: list[str]):
    for batch in batches:
        bodies = batch.column("body").to_pylist()
        layouts = batch.column("layout").to_pylist()
        pages = [read_page(b, l, whole, fields) for b, l in zip(bodies, layouts)]
        arrays = [batch.column(name) for name in keep]
        for name in fields:
            arrays.append(pa.array([p[name] for p in pages], type=_PAGE_ARROW[name]))
        yield pa.RecordBatch.from_arrays(arrays, names=keep + fields)


def with_unread(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``pages`` with those of the page fields ``fields`` that were not read as nulls."""
    return pages.withColumns({f.name: F.lit(None).cast(f.dataType) for f in PAGE_FIELDS.fields if f.name in fields and f.name not in pages.columns})


def parse_pages(
    pages: DataFrame, layout: str | None = None, whole: bool = False, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each row's ``body`` once and replace it by the raw page fields.

    ``pages`` needs a ``body`` column and either a ``layout`` column (from the site
    profile) or the ``layout`` argument.  All other columns pass through unchanged.
    With ``whole``, elements cut off by the end of a page count as missing.  ``fields`` names
    the page fields to read, by default all; a job that needs few of them is much faster so.
    """
    if "layout" not in pages.columns:
        pages = pages.withColumn("layout", F.lit(layout).cast("string"))
    keep = [c for c in pages.columns if c not in ("body",)]
    in_schema = pages.select(*keep).schema
    wanted = [f for f in PAGE_FIELDS.fields if fields is None or f.name in fields]
    if not wanted:
        return pages.select(*keep)
    names = [f.name for f in wanted]
    return pages.mapInArrow(lambda it: _read_batches(it, keep, whole, names), T.StructType(list(in_schema.fields) + wanted))
