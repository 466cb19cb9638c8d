"""Properties of the site jobs on the small captured tables: keys, accounting, independence
of partitioning, stream-equals-batch and checkpoint restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from huurlens.plans import analytics, catalog, store
from huurlens.schema import LISTING_COLUMNS
from huurlens.streaming import listings as streaming


@pytest.fixture(scope="module")
def base(sf_small):
    return sf_small


@pytest.fixture(scope="module")
def all_out(spark, base):
    out = catalog.all_sites(spark, base)
    return out.listings.collect(), out.rejects.collect()


def test_listing_keys_unique_and_typed(all_out):
    listings, _ = all_out
    keys = [(r.source, r.crawl_id, r.id) for r in listings]
    assert len(keys) == len(set(keys)) and keys
    assert all(r.status == "available" and r.countryid == 1 for r in listings)
    assert list(listings[0].asDict()) == LISTING_COLUMNS


def test_rejects_are_not_listings(all_out):
    listings, rejects = all_out
    kept = {(r.source, r.crawl_id, r.url) for r in listings}
    assert all(r.reasons for r in rejects)
    assert not kept & {(r.source, r.crawl_id, r.url) for r in rejects}


def test_independent_of_partitioning(spark, base, all_out):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = catalog.all_sites(spark, base).listings.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, again)) == sorted(map(tuple, all_out[0]))


def test_quarantine_accounts_every_response(spark, base):
    good, quarantine = store.store_split(spark, base)
    ids = spark.read.parquet(os.path.join(base, "responses.parquet")).select("response_id").distinct().count()
    g = good.select("response_id").collect()
    q = quarantine.select("response_id").collect()
    assert len(g) + len(q) == ids
    assert not {r.response_id for r in g} & {r.response_id for r in q}


def test_stream_equals_batch_and_restarts(spark, base):
    root = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    first = streaming.stream_listings(spark, base, out, ckpt)
    again = streaming.stream_listings(spark, base, out, ckpt)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    # batch: the same record rules over all responses at once
    from huurlens.plans.sites import site_config
    from huurlens.sources.responses import scan_responses

    sources = list(streaming.STREAM_HTML_SITES + streaming.STREAM_FEED_SITES)
    config = site_config(spark, base, sources)
    bases = {r["source"]: r["detail_base"] for r in config.select("source", "detail_base").collect()}
    batch = streaming.first_listing_per_url(
        streaming.batch_listings(scan_responses(spark, base).where(F.col("source").isin(sources)), config, bases)
    )
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, first.collect()))


def test_monitor_restart_same_result(spark, base):
    root = tempfile.mkdtemp(prefix="monitor-")
    out, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    first = sorted(map(tuple, streaming.stream_crawl_monitor(spark, base, out, ckpt).collect()))
    again = sorted(map(tuple, streaming.stream_crawl_monitor(spark, base, out, ckpt).collect()))
    assert first == again
    resp = spark.read.parquet(os.path.join(base, "responses.parquet")).dropDuplicates(["response_id"])
    assert sum(r[2] for r in first) == resp.count()


def test_reachability_starts_at_zero(spark, base):
    rows = analytics.link_reachability(spark, base).collect()
    starts = spark.read.parquet(os.path.join(base, "start_urls.parquet")).collect()
    zero = {(r.crawl_id, r.url) for r in rows if r.hops == 0}
    assert zero and zero <= {(s.crawl_id, s.url) for s in starts}
