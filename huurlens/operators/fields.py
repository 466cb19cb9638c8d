"""Fields that a user names, read from any HTML page in one pass.

A new question to stored pages, or a site of one's own, needs a list of fields and no new code::

    PageField("price", "span", ("class", "rent"))            # text of the first <span class="rent">
    PageField("photos", "img", take="src", every=True)       # src of all images
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from huurlens.operators.html import Node, parse_html


@dataclass(frozen=True)
class PageField:
    """What to read: elements named ``element`` that have the attribute value ``where``, if given.

    A class counts if it is one of the element's classes.  ``take`` is ``text`` or the name of an
    attribute; elements without it are skipped.  ``every`` keeps all values, not just the first.
    """

    name: str
    element: str
    where: tuple[str, str] | None = None
    take: str = "text"
    every: bool = False


def plan_fields(fields: Sequence[PageField]) -> dict[str, list[tuple]]:
    """The fields by element name, so that a page's elements are passed once."""
    if len({f.name for f in fields}) < len(fields):
        raise ValueError("two fields have the same name")
    plan: dict[str, list[tuple]] = {}
    for f in fields:
        attribute, value = f.where or (None, None)
        plan.setdefault(f.element.lower(), []).append((f.name, attribute and attribute.lower(), value, f.take.lower(), f.every))
    return plan


def read_fields(body: str | None, plan: dict[str, list[tuple]]) -> dict[str, list[str]]:
    """Values of each planned field in document order; text has its white space collapsed."""
    found: dict[str, list[str]] = {field[0]: [] for fields in plan.values() for field in fields}
    body = body or ""
    tail = body.rfind("<")
    if ">" not in body[tail:] and body[tail + 1 : tail + 2].strip():  # a tag that the page's end cuts off is no text
        body = body[:tail]
    for element in parse_html(body).elements():
        for name, attribute, value, take, every in plan.get(element.tag, ()):
            if (every or not found[name]) and _fits(element, attribute, value) and (take == "text" or take in element.attrs):
                found[name].append(" ".join(element.text().split()) if take == "text" else element.attrs[take])
    return found


def _fits(element: Node, attribute: str | None, value: str | None) -> bool:
    if attribute is None:
        return True
    return value in element.classes if attribute == "class" else element.attrs.get(attribute) == value


def extract_fields(pages: DataFrame, fields: Sequence[PageField]) -> DataFrame:
    """``pages`` with a ``fields`` column, a map from field name to values, in place of ``body``."""
    plan = plan_fields(fields)
    return read_bodies(pages, lambda body: read_fields(body, plan), "fields")


def read_bodies(pages: DataFrame, read_body: Callable[[str | None], dict[str, list[str]]], column: str) -> DataFrame:
    """``pages`` with what ``read_body`` finds in each ``body``, lists of texts by name, in its place."""
    keep = [c for c in pages.columns if c != "body"]
    kind = pa.map_(pa.string(), pa.list_(pa.string()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([list(read_body(body).items()) for body in batch.column("body").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), values], names=[*keep, column])

    schema = T.StructType([*pages.select(*keep).schema.fields, T.StructField(column, T.MapType(T.StringType(), T.ArrayType(T.StringType())))])
    return pages.mapInArrow(read, schema)
