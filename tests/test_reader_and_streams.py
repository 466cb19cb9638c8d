"""Deeply nested descriptions, addresses without a comma, and streams over differently split stores."""

import os

from pyspark.sql import functions as F

from huurlens.functions.address import split_address_comma
from huurlens.functions.urls import gallery_urls
from huurlens.operators.html import Node, to_markdown
from huurlens.streaming.listings import stream_crawl_monitor, stream_first_seen


def nested(tag, depth):
    top = node = Node("div", {})
    for _ in range(depth):
        child = Node(tag, {})
        node.children.append(child)
        node = child
    node.children.append("deep text")
    return top


def test_deep_nesting():
    assert to_markdown(nested("div", 5000)) == to_markdown(nested("span", 5000)) == "deep text"


def test_address_without_comma(spark):
    lines = ["1234 AB, Den Haag", "8197BS Leiden", "5945RF Den Haag", "5945 rf  Den Haag ", "Leiden"]
    rows = spark.createDataFrame([(x,) for x in lines], "a string").select(split_address_comma("a").alias("s")).select("s.*").collect()
    assert [tuple(r) for r in rows] == [("1234AB", "Den Haag"), ("8197BS", "Leiden"), ("5945RF", "Den Haag"), ("5945rf", "Den Haag"), (None, "Leiden")]


def test_quoted_photo_url_keeps_its_host(spark):
    item = F.array(F.struct(F.lit("style").alias("kind"), F.lit("background-image:url('https://cdn.example/a.jpg')").alias("value")))
    got = spark.range(1).select(gallery_urls(item, F.lit("https://s.example/x")).alias("u")).first().u
    assert got == ["'https://cdn.example/a.jpg'"]


def test_streams_count_every_row_however_the_store_is_split(spark, sf_small, tmp_path):
    store = spark.read.parquet(os.path.join(sf_small, "responses.parquet"))
    store.repartition(4).write.parquet(str(tmp_path / "responses.parquet"))
    want = store.dropDuplicates(["response_id"]).count()
    results = []
    for base, files in ((sf_small, None), (str(tmp_path), 1)):
        monitor = sorted(map(tuple, stream_crawl_monitor(spark, base, files_per_batch=files).collect()))
        assert sum(r[2] for r in monitor) == want
        results.append((monitor, sorted(map(tuple, stream_first_seen(spark, base, files_per_batch=files).collect()))))
    assert results[0] == results[1]
