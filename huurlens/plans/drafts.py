"""Drafting extraction rules for a site from values that are already known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huurlens.functions.urls import same_path
from huurlens.operators.fields import read_bodies
from huurlens.operators.html import texts_by_place
from huurlens.session import cut_lineage
from huurlens.sources.responses import read_table, scan_responses, usable

KNOWN = ("title", "zipcode", "city", "livingsurface")


def _bare(c: Column) -> Column:
    """Lower case without white space, so that ``1234 AB`` and ``1234ab`` are equal."""
    return F.lower(F.regexp_replace(c, r"(?U)\s+", ""))


def rate_places(pages: DataFrame, fields: tuple[str, ...] = KNOWN) -> DataFrame:
    """How reliably each place of a site's pages states each of the known ``fields``.

    ``pages`` has ``response_id``, ``source``, ``body`` and the fields; null and blank values are unknown.  A place is
    the tag before a text.  Its recall is the share of pages with a known value that state it there, its precision
    the share of the texts there that state it.  A page shrinks to counts before anything is shuffled.
    """
    values = F.array(*(F.struct(F.lit(f).alias("field"), _bare(F.col(f).cast("string")).alias("value")) for f in fields))
    known = pages.select("response_id", "source", "body", F.filter(values, lambda v: v["value"] != "").alias("known"))
    texts = read_bodies(known, texts_by_place, "places").withColumn("places", F.transform(
        F.map_entries("places"), lambda p: F.struct(p["key"].alias("place"), F.transform(p["value"], _bare).alias("texts"))))

    def counts(value: Column) -> Column:
        return F.transform("places", lambda p: F.struct(
            p["place"].alias("place"), F.size(p["texts"]).alias("n_texts"),
            F.size(F.filter(p["texts"], lambda text: F.contains(text, value["value"]))).alias("n_hits")))

    counted = texts.select("response_id", "source", F.transform("known", lambda v: F.struct(v["field"].alias("field"), counts(v).alias("places"))).alias("known"))
    counted = cut_lineage(counted.dropDuplicates(["response_id"]), "places").select("source", F.explode("known").alias("known")).select("source", "known.*")
    totals = counted.groupBy("source", "field").agg(F.count("*").alias("n_known"))
    places = counted.select("source", "field", F.explode("places").alias("at")).groupBy("source", "field", F.col("at.place").alias("place")).agg(
        F.count_if(F.col("at.n_hits") > 0).alias("n_pages"), F.sum("at.n_texts").alias("n_texts"), F.sum("at.n_hits").alias("n_hits"))
    return places.where("n_hits > 0").join(totals, ["source", "field"]).select(
        "source", "field", "place", "n_known", "n_pages", "n_texts", "n_hits",
        (F.col("n_pages") / F.col("n_known")).alias("recall"), (F.col("n_hits") / F.col("n_texts")).alias("precision"))


def draft_site_rules(spark: SparkSession, base: str) -> DataFrame:
    """Where each site's pages state what was published about their homes, by the latest page of each home."""
    published = read_table(spark, base, "published_listings").select("url", *KNOWN).dropDuplicates(["url"])
    stored = usable(scan_responses(spark, base)).where(
        F.lower("content_type").startswith("text/html") & same_path(F.coalesce("final_url", "url"), "url"))
    latest = stored.select("url", "fetched_at", "response_id").join(published, "url").groupBy("url", *KNOWN).agg(
        F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id"))
    latest = cut_lineage(latest.drop("url"), "latest")
    return rate_places(stored.select("response_id", "source", "body").join(latest, "response_id"))
