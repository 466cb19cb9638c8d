"""Writing listings: JSON Lines, CSV and XML per source, partition overwrite, table merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huurlens.schema import LISTING_COLUMNS, LISTING_SCHEMA, PUBLISHED_SCHEMA, conform
from huurlens.session import cut_lineage

TEXT_COLUMNS = sorted(LISTING_COLUMNS)


def sink_json(listings: DataFrame, path: str) -> None:
    """UTF-8 JSON Lines, one folder per source, every field written (null as null)."""
    (
        listings.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .partitionBy("source")
        .json(path)
    )


def read_json_listings(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([f for f in LISTING_SCHEMA.fields if f.name != "source"])
    return spark.read.schema(schema).json(path).select(*LISTING_COLUMNS)


def as_text(listings: DataFrame) -> DataFrame:
    """Every listing field as text: photos joined by ';', decimals with two places, dates ISO."""
    cols = []
    for f in LISTING_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c, ";")
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return listings.select(*cols)


def sink_csv(listings: DataFrame, path: str) -> None:
    """CSV per source with a header, columns in ascending name order, photos joined by ';'.

    Fields holding commas, quotes or newlines are quoted, quotes doubled; null is an
    empty field and empty text a pair of quotes, so that both come back as they were.
    """
    text = as_text(listings).withColumn("photos", F.nullif("photos", F.lit("")))  # an empty list is an empty field
    ordered = [c for c in TEXT_COLUMNS if c != "source"] + ["source"]
    (
        text.select(*ordered).write.mode("overwrite")
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", '""').option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .partitionBy("source").csv(path)
    )


def read_csv_listings(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in TEXT_COLUMNS if c != "source"])
    df = (
        spark.read.schema(schema).option("header", True).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("nullValue", "\0").csv(path)
    )
    return df.select(*LISTING_COLUMNS)


def sink_xml(listings: DataFrame, path: str) -> None:
    """XML per source: root ``items``, one ``item`` per listing, one child per non-null field."""
    (
        as_text(listings).write.mode("overwrite").format("xml")
        .option("rootTag", "items").option("rowTag", "item")
        .partitionBy("source").save(path)
    )


def read_xml_listings(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS if c != "source"])
    df = spark.read.format("xml").option("rowTag", "item").schema(schema).load(path)
    return df.select(*LISTING_COLUMNS)


def write_listings(listings: DataFrame, path: str) -> None:
    """Listings as Parquet partitioned by source; an overwrite replaces only the sources
    present in ``listings`` (dynamic partition overwrite)."""
    listings.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(path)


def overwrite_source(listings: DataFrame, path: str, source: str) -> None:
    """Replace one source's partition with ``listings`` (rows of that source only).

    The partition folder is overwritten as a whole, so an empty rerun leaves the
    source with no rows instead of keeping its earlier output.
    """
    rows = listings.where(F.col("source") == source).drop("source")
    rows.write.mode("overwrite").parquet(f"{path}/source={source}")


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LISTING_COLUMNS)


def merge_published(published: DataFrame, listings: DataFrame, crawls: DataFrame) -> DataFrame:
    """The published listing table after merging new listing rows, keyed by URL.

    Per URL the latest new row wins (latest crawl start, then larger crawl_id).  A URL
    in both keeps its ``first_seen``; a new URL's ``first_seen`` is its earliest crawl
    start.  Published rows without a new row are unchanged.  Merging the same rows
    again changes nothing.
    """
    rows = listings.join(crawls.select("crawl_id", "started_at"), "crawl_id")
    w = Window.partitionBy("url").orderBy(F.col("started_at").desc(), F.col("crawl_id").desc())
    first_seen = F.min("started_at").over(Window.partitionBy("url"))
    winners = (
        rows.withColumn("_first", first_seen)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "url", "source", F.col("id").alias("listing_id"), F.lit("available").alias("status"), "title", "street",
            "streetnr", "zipcode", "city", "price", "livingsurface", "rooms", "photos",
            F.col("_first").alias("new_first_seen"), F.col("started_at").alias("last_seen"),
            F.col("crawl_id").alias("last_crawl_id"),
        )
    )
    winners = cut_lineage(winners, "winners")  # used twice below
    old = published.select("url", F.col("first_seen").alias("old_first_seen"))
    updated = winners.join(old, "url", "left").select(
        *[c for c in winners.columns if c not in ("new_first_seen",)],
        F.coalesce(F.col("old_first_seen"), F.col("new_first_seen")).alias("first_seen"),
    ).drop("old_first_seen")
    untouched = published.join(winners.select("url"), "url", "left_anti")
    return conform(untouched, PUBLISHED_SCHEMA).unionByName(conform(updated, PUBLISHED_SCHEMA))


def merge_into(spark: SparkSession, table_path: str, listings: DataFrame, crawls: DataFrame) -> DataFrame:
    """Merge listing rows into the published table stored at ``table_path`` in place.

    The merged table is materialised in the checkpoint folder first, then written
    over the table, so the job never reads and overwrites the same files at once.
    """
    current = spark.read.schema(PUBLISHED_SCHEMA).parquet(table_path)
    merged = cut_lineage(merge_published(current, listings, crawls), "merge")
    merged.write.mode("overwrite").parquet(table_path)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(table_path)
