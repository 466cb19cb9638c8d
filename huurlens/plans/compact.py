"""A smaller response store: each distinct body once, and captures that refer to it.

Sites serve most pages again and again unchanged, so bodies are keyed by their SHA-256.  The two
tables give back every response exactly, which is checked after each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huurlens.schema import RESPONSES_SCHEMA
from huurlens.session import work_dir
from huurlens.sources.responses import scan_responses

CAPTURE_COLUMNS = [c for c in RESPONSES_SCHEMA.names if c != "body"]


def compact(responses: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write ``output/captures`` and ``output/bodies`` and return both.

    Copies of a ``response_id`` collapse.  A body that many captures share is reduced to
    one per task before it is moved.
    """
    keyed = responses.withColumn("body_sha256", F.sha2("body", 256))
    keyed.select(*CAPTURE_COLUMNS, "body_sha256").dropDuplicates(["response_id"]).write.parquet(f"{output}/captures")
    bodies = keyed.where("body is not null").select("body_sha256", "body").dropDuplicates(["body_sha256"])
    bodies.write.parquet(f"{output}/bodies")
    spark = responses.sparkSession
    return spark.read.parquet(f"{output}/captures"), spark.read.parquet(f"{output}/bodies")


def restore(captures: DataFrame, bodies: DataFrame) -> DataFrame:
    """The responses as they were before ``compact``."""
    known = bodies.withColumnRenamed("body_sha256", "known")
    return captures.join(known, F.col("body_sha256") == F.col("known"), "left").select(*RESPONSES_SCHEMA.names)


def _fingerprint(rows: DataFrame, digest: Column | str) -> tuple:
    """Number of responses and a sum over hashes of all their values, bodies by their digest."""
    each = rows.select("response_id", F.xxhash64(*CAPTURE_COLUMNS, digest).cast("decimal(38,0)").alias("hash")).distinct()
    return tuple(each.agg(F.count("*"), F.sum("hash")).first())


def check_compact(responses: DataFrame, captures: DataFrame, bodies: DataFrame) -> None:
    """Raise ``ValueError`` unless both tables together give back ``responses``.

    Digests stand for bodies, so no body is moved: captures must equal the responses, every
    digest must have its body, and every body must still have its digest.
    """
    if _fingerprint(responses, F.sha2("body", 256)) != _fingerprint(captures, "body_sha256"):
        raise ValueError("captures differ from the responses")
    whole = bodies.select(F.when(F.sha2("body", 256) == F.col("body_sha256"), F.col("body_sha256")).alias("whole"))
    missing = captures.where("body_sha256 is not null").join(whole, F.col("body_sha256") == F.col("whole"), "left_anti")
    if not missing.isEmpty():
        raise ValueError("captures refer to bodies that are missing or damaged")


def body_usage(captures: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per body its size in bytes, captures, distinct URLs, first capture and the time it was in use."""
    by_url = captures.where("body_sha256 is not null").groupBy("body_sha256", "url").agg(
        F.count("*").alias("n"), F.min(F.struct("fetched_at", "response_id")).alias("first"), F.max("fetched_at").alias("last"))
    used = by_url.groupBy(F.col("body_sha256").alias("used")).agg(
        F.sum("n").alias("n_responses"), F.count("*").alias("n_urls"), F.min("first").alias("first"), F.max("last").alias("last_seen"))
    sizes = bodies.select("body_sha256", F.octet_length("body").cast("long").alias("n_bytes"))
    return sizes.join(used, F.col("body_sha256") == F.col("used")).select(
        "body_sha256", "n_bytes", "n_responses", "n_urls", F.col("first.response_id").alias("first_response_id"),
        F.col("first.fetched_at").alias("first_seen"), "last_seen")


def compact_response_store(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Compact all responses into ``output`` or a new folder, check the result and report each body's use."""
    responses = scan_responses(spark, base)
    captures, bodies = compact(responses, output or work_dir(spark, "compact-store"))
    check_compact(responses, captures, bodies)
    return body_usage(captures, bodies)


COMPACT_RESPONSE_STORE_SQL = """
WITH once AS (SELECT DISTINCT ON (response_id) * FROM responses)
SELECT sha256(body) AS body_sha256, CAST(strlen(any_value(body)) AS BIGINT) AS n_bytes, count(*) AS n_responses,
       count(DISTINCT url) AS n_urls, arg_min(response_id, (fetched_at, response_id)) AS first_response_id,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM once WHERE body IS NOT NULL GROUP BY sha256(body)
"""
