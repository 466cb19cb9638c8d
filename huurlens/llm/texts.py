"""Shared text helpers: ASCII rules for case and white space, bounded samples, Arrow passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACES = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay (``lower`` is the fast path for pure ASCII)."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column, gaps: str = SPACES) -> Column:
    """Words between ``gaps`` (a regular expression), null texts giving none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), gaps), lambda w: w != "")


def count_words(text: Column, gaps: str = SPACES) -> Column:
    """Number of words, without building them: pieces between gaps less the empty ends."""
    filled = F.coalesce(text, F.lit(""))
    return F.size(split_words(filled, gaps)).cast("long")


def utf8_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, split at the six ASCII white-space characters."""
    return (text or "").encode("utf-8", "replace").split()


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training must not see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows in a fixed pseudo-random order of ``doc_id``, ready to broadcast."""
    return F.broadcast(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def map_batches(df: DataFrame, per_batch: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Run ``per_batch`` on each Arrow batch; it returns the new columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = per_batch(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
