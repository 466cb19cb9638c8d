"""Feed records and typed leaves on small made-up feed bodies."""

import json

from pyspark.sql import functions as F

from huurlens.operators import feeds
from huurlens.schema import RESPONSES_SCHEMA


def _responses(spark, bodies):
    rows = []
    for i, (url, body) in enumerate(bodies):
        rows.append((i, "s", "c", url, url, 200, "application/json", "GET", None, body, None))
    return spark.createDataFrame(rows, RESPONSES_SCHEMA).withColumn(
        "fetched_at", F.to_timestamp(F.lit("2024-01-01 00:00:00"))
    )


PAGE0 = "https://api.s.example/data?page=%7B%22pageSize%22%3A2%2C%22pageNumber%22%3A0%7D"
PAGE1 = "https://api.s.example/data?page=%7B%22pageSize%22%3A2%2C%22pageNumber%22%3A1%7D"


def test_feed_records_roots(spark):
    bodies = [
        ("https://a.example/objects.json", json.dumps({"objects": [{"id": 1}, {"id": "2"}]})),
        (PAGE1, json.dumps({"page": {"totalItems": 3}, "values": [{"data": {"id": 7}}]})),
        ("https://a.example/root", json.dumps([{"house_id": 9}])),
        ("https://a.example/bad", '{"objects": [1, 2'),
    ]
    recs = feeds.with_record_text(feeds.feed_records(_responses(spark, bodies)))
    got = sorted((r.url, r.page_no, r.pos, json.loads(r.record)) for r in recs.collect())
    assert got == [
        ("https://a.example/objects.json", 0, 0, {"id": 1}),
        ("https://a.example/objects.json", 0, 1, {"id": "2"}),
        ("https://a.example/root", 0, 0, {"house_id": 9}),
        (PAGE1, 1, 0, {"data": {"id": 7}}),
    ]


def test_typed_leaves(spark):
    records = [
        {"id": 1, "price": 0, "surface": "0", "rooms": "3", "lat": "52.1", "lng": 4.5},
        {"id": 2, "price": "1.250", "surface": "", "rooms": False, "lat": "n.v.t.", "lng": None},
        {"id": 3, "price": "n.v.t.", "surface": 85, "rooms": 4, "lat": 52, "lng": "4"},
    ]
    body = json.dumps({"objects": records})
    typed = feeds.feed_values_typed(feeds.feed_records(_responses(spark, [("https://a.example/f", body)])))
    got = {r.record_id: r for r in typed.collect()}
    assert (got["1"].price, got["1"].surface, got["1"].rooms, got["1"].lat, got["1"].lon) == (None, 0, 3, 52.1, 4.5)
    assert got["1"].bad_number is False
    assert got["2"].surface is None and got["2"].rooms is None and got["2"].lat is None
    assert got["3"].price is None and got["3"].bad_number is True and got["3"].surface == 85


def test_filter_spec_and_window(spark):
    page0 = {"page": {"totalItems": 3}, "values": [
        {"data": {"id": 1, "tmp_label": "Verhuurd", "price": 2000, "tmp_interior": "Gemeubileerd"}},
        {"data": {"id": 2, "tmp_label": "Beschikbaar", "price": "900", "tmp_interior": "Kaal"}},
    ]}
    page1 = {"page": {"totalItems": 3}, "values": [{"data": {"id": 3, "price": "1500"}}]}
    recs = feeds.feed_records(_responses(spark, [(PAGE0, json.dumps(page0)), (PAGE1, json.dumps(page1))]))
    kept = feeds.filter_feed_spec(recs).select(feeds.record_id(F.col("rec")).alias("id")).collect()
    assert [r.id for r in kept] == ["3"]
    everything = feeds.filter_feed_spec(recs, [("data.tmp_label", "NE", "*")]).count()
    assert everything == 3
    window = feeds.feed_window(recs, 0, 2, 2).orderBy("row_no").collect()
    assert [(r.row_no, r.page_no, r.pos) for r in window] == [(1, 0, 0), (2, 0, 1), (3, 1, 0)]
    only_first = feeds.feed_window(recs, 0, 2, 1).count()
    assert only_first == 2


def test_bad_number_in_costs_and_coordinates(spark):
    body = json.dumps([
        {"id": 1, "forsale_service_costs": "n.v.t."}, {"id": 2, "data": {"locality": {"lng": "onbekend"}}},
        {"id": 3, "forsale_service_costs": "50", "lat": "52.1"}, {"id": 4, "forsale_service_costs": 0},
    ])
    records = feeds.feed_records(_responses(spark, [("https://a.example/root", body)]))
    got = {r.record_id: r.bad_number for r in feeds.feed_values_typed(records).collect()}
    assert got == {"1": True, "2": True, "3": False, "4": False}
