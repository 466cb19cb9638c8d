"""Typing of raw export text, validation of repeated lines, and the listing sinks (made-up rows)."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from huurlens.schema import LISTING_COLUMNS, LISTING_SCHEMA
from huurlens.sources import sinks


def _listing(source, crawl, url, **kw):
    row = {c: None for c in LISTING_COLUMNS}
    row.update(source=source, crawl_id=crawl, id=url, url=url, status="available", countryid=1, photos=[])
    row.update(kw)
    return row


def _listings(spark):
    rows = [
        _listing("a", "c1", "https://a.example/w/1", title='Kade "12", hs', price=1250, photos=["p1", "p2"],
                 description="Regel één\nline <two> & more", servicecosts=None, available_from=dt.date(2024, 2, 15),
                 lat=52.1),
        _listing("b", "c2", "https://b.example/w/2", streetnr="", price=None),
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_json_round_trip(spark):
    path = tempfile.mkdtemp(prefix="json-")
    df = _listings(spark)
    sinks.sink_json(df, path)
    back = sinks.read_json_listings(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(d for d in os.listdir(path) if d.startswith("source=")) == ["source=a", "source=b"]
    again = tempfile.mkdtemp(prefix="json2-")
    sinks.sink_json(back, again)
    assert sorted(sinks.read_json_listings(spark, again).collect()) == sorted(df.collect())


def test_csv_and_xml_text(spark):
    df = _listings(spark)
    expected = sorted(sinks.as_text(df).collect())
    path = tempfile.mkdtemp(prefix="csv-")
    sinks.sink_csv(df, path)
    back = sinks.read_csv_listings(spark, path)
    got = sorted(back.collect())
    assert [r.description for r in got] == [r.description for r in expected]
    assert [r.photos for r in got] == ["p1;p2", None]
    xml = tempfile.mkdtemp(prefix="xml-")
    sinks.sink_xml(df, xml)
    back = sinks.read_xml_listings(spark, xml)
    assert back.groupBy("source").count().orderBy("source").collect()[0]["count"] == 1
    assert back.where(F.col("source") == "a").first().description == "Regel één\nline <two> & more"


def test_overwrite_source_clears_empty_rerun(spark):
    path = tempfile.mkdtemp(prefix="listings-")
    df = _listings(spark)
    sinks.write_listings(df, path)
    sinks.overwrite_source(df.where(F.lit(False)), path, "a")
    left = sinks.read_listings(spark, path)
    assert [r.source for r in left.collect()] == ["b"]


def test_merge_keeps_first_seen_and_is_idempotent(spark, tmp_path):
    from huurlens.schema import PUBLISHED_SCHEMA

    table = str(tmp_path / "published")
    old = {
        "url": "https://a.example/w/1", "source": "a", "listing_id": "https://a.example/w/1", "status": "rented",
        "title": "Oud 1", "street": "Oud", "streetnr": "1", "zipcode": None, "city": "X", "price": 900,
        "livingsurface": None, "rooms": None, "photos": [], "first_seen": dt.datetime(2023, 1, 1),
        "last_seen": dt.datetime(2023, 6, 1), "last_crawl_id": "old-1",
    }
    untouched = {**old, "url": "https://a.example/w/9", "listing_id": "https://a.example/w/9"}
    spark.createDataFrame([old, untouched], PUBLISHED_SCHEMA).write.parquet(table)
    rows = [
        _listing("a", "c1", "https://a.example/w/1", title="Nieuw 1", price=1000),
        _listing("a", "c2", "https://a.example/w/1", title="Nieuwer 1", price=None),
        _listing("a", "c1", "https://a.example/w/2", title="Twee", price=1500),
    ]
    listings = spark.createDataFrame(rows, LISTING_SCHEMA)
    crawls = spark.createDataFrame(
        [("c1", dt.datetime(2024, 3, 1)), ("c2", dt.datetime(2024, 4, 1))], "crawl_id string, started_at timestamp"
    )
    first = sorted(map(tuple, sinks.merge_into(spark, table, listings, crawls).collect()))
    again = sorted(map(tuple, sinks.merge_into(spark, table, listings, crawls).collect()))
    assert first == again
    got = {r.url: r for r in sinks.merge_into(spark, table, listings, crawls).collect()}
    assert got["https://a.example/w/1"].first_seen == dt.datetime(2023, 1, 1)
    assert got["https://a.example/w/1"].price is None and got["https://a.example/w/1"].title == "Nieuwer 1"
    assert got["https://a.example/w/1"].status == "available" and got["https://a.example/w/1"].last_crawl_id == "c2"
    assert got["https://a.example/w/2"].first_seen == dt.datetime(2024, 3, 1)
    assert got["https://a.example/w/9"].last_crawl_id == "old-1"


def test_csv_tells_empty_text_from_null(spark, tmp_path):
    rows = [_listing("a", "c", "u1", streetnr="", description=""), _listing("a", "c", "u2", description=" \n x ")]
    df = spark.createDataFrame([tuple(r[c] for c in LISTING_COLUMNS) if isinstance(r, dict) else r for r in rows], LISTING_SCHEMA)
    sinks.sink_csv(df, str(tmp_path / "csv"))
    got = {r.url: (r.streetnr, r.description) for r in sinks.read_csv_listings(spark, str(tmp_path / "csv")).collect()}
    assert got == {"u1": ("", ""), "u2": (None, " \n x ")}
