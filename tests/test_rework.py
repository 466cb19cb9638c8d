"""Raw CSV files read back, unfilled labels, redirects and the compact store; all rows are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from huurlens.functions.urls import same_path
from huurlens.plans import compact
from huurlens.schema import RESPONSES_SCHEMA


def test_same_path(spark):
    pairs = [("https://a.example/w/1", "https://a.example/w/1?lang=nl", True), ("https://a.example/w/1", "https://a.example/w/1/?lang=nl#x", True),
             ("https://a.example/w/1", "https://a.example/w/2", False), ("https://a.example/w/1", "https://a.example/", False),
             ("https://a.example", "https://www.a.example/", True), ("https://a.example/w/1?next=/w/2", "https://a.example/w/1", True)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean").select("same", same_path("a", "b").alias("got")).collect()
    assert [r.got for r in rows] == [r.same for r in rows]


def test_compact_store_gives_back_every_response(spark):
    def response(i, body, url="u"):
        return (i, "s", "c", url, url, 200, "text/html", "GET", None, body, dt.datetime(2024, 1, 1 + i % 7))

    rows = [response(i, body) for i, body in enumerate([None, "", " ", "A", "a", "é", "é", "a", "a", None])]
    responses = spark.createDataFrame(rows + rows[:4], RESPONSES_SCHEMA)
    captures, bodies = compact.compact(responses, tempfile.mkdtemp(prefix="compact-") + "/store")
    compact.check_compact(responses, captures, bodies)
    assert bodies.count() == 6  # the two accented letters are written with different code points
    assert sorted(compact.restore(captures, bodies).collect(), key=lambda r: r.response_id) == sorted(rows)
    with pytest.raises(ValueError, match="missing or damaged"):
        compact.check_compact(responses, captures, bodies.withColumn("body", F.upper("body")))
    with pytest.raises(ValueError, match="captures differ"):
        compact.check_compact(responses, captures.withColumn("url", F.lit("other")), bodies)


def test_listings_and_rejects_share_one_walk(spark, sf_small):
    from huurlens.plans.sites import html_site_job

    out = html_site_job(spark, sf_small, ["grachtzicht"])
    for rows in (out.listings, out.rejects):
        assert "UnionLoop" not in rows._jdf.queryExecution().optimizedPlan().toString()
