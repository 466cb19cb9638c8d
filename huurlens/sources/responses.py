"""Reading the response store and the other input tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huurlens.schema import TABLE_SCHEMAS

NOT_BLANK = r"(?U)\S"  # one character that is no Unicode white space; the search stops there


def table_path(base: str, name: str) -> str:
    """``base/name.parquet`` when ``base`` is a folder of tables, else ``base`` itself."""
    if base.endswith(".parquet") or base.endswith("/" + name):
        return base
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table with its declared schema (no inference, so types never drift)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


# Rows of the response store hold bodies of up to a few hundred KB.  Spark's default
# batches (4,096 rows per Parquet read batch, 10,000 rows per Arrow batch) would put
# hundreds of MB in one batch, so the scan lowers both unless the session chose them.
WIDE_ROW_BATCH = {
    "spark.sql.parquet.columnarReaderBatchSize": ("4096", "256"),
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "256"),
}


def limit_wide_batches(spark: SparkSession) -> None:
    for key, (default, small) in WIDE_ROW_BATCH.items():
        if spark.conf.get(key, default) == default:
            spark.conf.set(key, small)


def scan_responses(spark: SparkSession, base: str) -> DataFrame:
    """The response store with the declared schema.  Filters on ``source``, ``http_status``
    or ``content_type`` written after this reach the Parquet scan."""
    limit_wide_batches(spark)
    return read_table(spark, base, "responses")


def is_json(content_type_col="content_type"):
    return F.coalesce(F.lower(F.col(content_type_col)).startswith("application/json"), F.lit(False))


def usable(responses: DataFrame) -> DataFrame:
    """2xx responses with a non-blank body."""
    return responses.where(
        F.col("http_status").between(200, 299)
        & F.col("body").rlike(NOT_BLANK)
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``page_kind`` (``feed`` for JSON bodies, else ``html``) and a quarantine ``reason``
    (null when the response is usable)."""
    body_blank = ~F.coalesce(F.col("body").rlike(NOT_BLANK), F.lit(False))
    bad_json = is_json() & F.try_parse_json(F.col("body")).isNull()
    reason = (
        F.when(~F.coalesce(F.col("http_status").between(200, 299), F.lit(False)),
               F.concat(F.lit("http status "), F.coalesce(F.col("http_status").cast("string"), F.lit("missing"))))
        .when(body_blank, F.lit("empty body"))
        .when(bad_json, F.lit("bad json"))
    )
    return responses.withColumn("page_kind", F.when(is_json(), F.lit("feed")).otherwise(F.lit("html"))).withColumn(
        "reason", reason
    )


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``.  Rows sharing an id are exact copies, so any one of
    them stands for all; the aggregation is partial per partition before the shuffle."""
    return responses.dropDuplicates(["response_id"])


def latest_per_url(df: DataFrame, keys=("crawl_id", "url")) -> DataFrame:
    """Per crawl and URL, the response with the latest ``fetched_at`` (ties: larger id).

    Run on narrow rows (after extraction) so the shuffle carries fields, not bodies.
    Repeated copies of one response collapse here as well.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def read_start_urls(spark: SparkSession, base: str) -> DataFrame:
    """Start URLs per crawl, repeated rows once."""
    return read_table(spark, base, "start_urls").dropDuplicates(["source", "crawl_id", "url"])


def read_profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "site_profiles")
