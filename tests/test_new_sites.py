"""Named page fields, sites with their own rules and the archive; the pages are made up."""

import os
import tempfile

from pyspark.sql import functions as F

from huurlens.operators.fields import PageField, extract_fields, plan_fields, read_fields
from huurlens.operators.html import read_page
from huurlens.plans import catalog, store
from huurlens.plans.sites import SiteOutput
from huurlens.schema import project_listing

PAGE = """<html><!-- <h1>no</h1> --><script>var x = "<h1>no</h1>";</script><H1 CLASS="big title">Kade&nbsp;1 <b>hs</b></H1><h1>Second</h1>
<a class="x card" HREF="/1?a=1&amp;b=2">one</a><a class="card">none</a><a class="Card" href="/3">other</a><a class="card" href="">empty</a>
<p></p><p>Last <i>one</i> <a hre"""


def test_fields_follow_their_definition():
    fields = [PageField("title", "h1"), PageField("titles", "H1", every=True), PageField("links", "a", ("class", "card"), "HREF", True),
              PageField("text", "p", every=True), PageField("none", "table"), PageField("big", "h1", ("CLASS", "big"))]
    assert read_fields(PAGE, plan_fields(fields)) == {
        "title": ["Kade 1 hs"], "titles": ["Kade 1 hs", "Second"], "links": ["/1?a=1&b=2", ""], "text": ["", "Last one"], "none": [], "big": ["Kade 1 hs"]}
    assert read_fields(None, plan_fields(fields[:1])) == {"title": []}


def test_page_fields(spark, sf_small):
    rows = store.page_fields(spark, sf_small).collect()
    assert {r.field for r in rows} == {"title", "cards", "paragraphs", "latitude"}
    assert len(rows) == 4 * len({r.response_id for r in rows})
    assert max(len(r["values"]) for r in rows if r.field == "title") == 1


def test_a_user_adds_a_site(spark):
    """Its pages have markup that no built-in site uses; one of them lacks a title."""
    pages = spark.createDataFrame([
        ("https://new.example/1", '<h2 class="name">Dorpsweg 3</h2><em data-kind="rent">950</em>'), ("https://new.example/2", "<em>sold</em>"),
    ], "url string, body string")
    fields = [PageField("name", "h2", ("class", "name")), PageField("rent", "em", ("data-kind", "rent"))]

    def records(spark, base):
        read = extract_fields(pages, fields).select("url", F.get("fields.name", F.lit(0)).alias("name"), F.get("fields.rent", F.lit(0)).alias("rent"))
        rows = read.withColumns({"source": F.lit("newsite"), "crawl_id": F.lit("c1")})
        return SiteOutput(
            project_listing(rows.where("name is not null"), {"id": F.col("url"), "url": F.col("url"), "title": F.col("name"), "price": F.col("rent")}),
            rows.where("name is null").select("source", "crawl_id", "url", F.array(F.lit("missing title")).alias("reasons")))

    output = tempfile.mkdtemp(prefix="site-")
    [row] = catalog.run_site_profile(spark, "unused", "newsite", output=output, records=records).collect()
    assert (row.source, row.title, row.price, row.status) == ("newsite", "Dorpsweg 3", 950, "available")
    assert spark.read.parquet(f"{output}/rejects").first().url == "https://new.example/2"


def test_elements_cut_off_by_the_end_are_missing():
    start = '<html><body><main><h1 class="title">Kade 1</h1><ul class="kenmerken"><li><span>Borg</span>€ 1</li>'
    assert len(read_page(start + "<li><span>Inhoud</span>12", "li", whole=True)["pairs"]) == 1
    assert len(read_page(start + "<li><span>Inhoud</span>12", "li")["pairs"]) == 2
    assert read_page('<body><h1 class="title">Kad', "li", whole=True)["title"] is None
    assert read_page('<body><h1 class="title">Kade</h1><div class="address">1234 A', "li", whole=True)["address"] is None
