"""End-to-end jobs over a tiny response store written by the test (made-up site and pages)."""

import datetime as dt
import os

import pytest

from huurlens.plans import analytics, store
from huurlens.schema import LISTING_SCHEMA, RESPONSES_SCHEMA, SITE_PROFILES_SCHEMA, START_URLS_SCHEMA
from huurlens.session import work_dir

HOST = "https://www.s.example"


def _index(cards, nxt=None):
    items = "".join(f'<article class="card"><a href="{href}"><h2>T</h2></a></article>' for href in cards)
    pager = f'<a class="next" href="{nxt}">Volgende</a>' if nxt else ""
    return f'<html><body><div class="results">{items}</div><nav class="pagination">{pager}</nav></body></html>'


def _detail(title):
    return f'<html><body><h1 class="title">{title}</h1><div class="kenmerken"></div></body></html>'


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    t0 = dt.datetime(2024, 3, 1, 12)
    pages = [
        (f"{HOST}/aanbod/", _index(["/woning/a/", "/woning/b/#foto", "https://elders.example/woning/x/"], "/aanbod/page/2/")),
        (f"{HOST}/aanbod/page/2/", _index(["/woning/c/", "/woning/a/"], "/aanbod/")),  # loops back to page 1
        (f"{HOST}/woning/a/", _detail("Laan 1")),
        (f"{HOST}/woning/b/", _detail("Laan 2")),
    ]
    rows = []
    for i, (url, body) in enumerate(pages):
        rows.append((i + 1, "s", "c1", url, url, 200, "text/html", "GET", None, body, t0 + dt.timedelta(minutes=i)))
    rows.append((99, "s", "c1", f"{HOST}/woning/c/", f"{HOST}/woning/c/", 503, None, "GET", None, None,
                 t0 + dt.timedelta(minutes=9)))
    spark.createDataFrame(rows, RESPONSES_SCHEMA).write.parquet(os.path.join(root, "responses.parquet"))
    profile = [("s", "S", "www.s.example", ["s.example"], "class", "next_walk", "card", "per_month", 10, None,
                f"{HOST}/woning/")]
    spark.createDataFrame(profile, SITE_PROFILES_SCHEMA).write.parquet(os.path.join(root, "site_profiles.parquet"))
    spark.createDataFrame([("s", "c1", f"{HOST}/aanbod/")] * 2, START_URLS_SCHEMA).write.parquet(
        os.path.join(root, "start_urls.parquet")
    )
    return root


def test_requests_follow_and_uncached(spark, base):
    requests = {r.url: r for r in store.distinct_requests(spark, base).collect()}
    assert set(requests) == {f"{HOST}/woning/a/", f"{HOST}/woning/b/", f"{HOST}/woning/c/"}
    assert requests[f"{HOST}/woning/a/"].n_links == 2
    assert requests[f"{HOST}/woning/a/"].first_page_url == f"{HOST}/aanbod/"
    followed = {r.url for r in store.follow_links(spark, base).collect()}
    assert followed == {f"{HOST}/woning/a/", f"{HOST}/woning/b/"}
    uncached = {r.url: r.last_status for r in store.uncached_links(spark, base).collect()}
    assert uncached == {f"{HOST}/woning/c/": 503}


def test_reachability_hops(spark, base):
    got = {r.url: r.hops for r in analytics.link_reachability(spark, base).collect()}
    assert got == {
        f"{HOST}/aanbod/": 0,
        f"{HOST}/aanbod/page/2/": 1,
        f"{HOST}/woning/a/": 1,
        f"{HOST}/woning/b/": 1,
    }


def test_one_index_site_job(spark, tmp_path):
    from huurlens.plans.catalog import run_site_profile, site_job

    root = str(tmp_path)
    host = "https://www.zw.example"
    index = (
        '<div class="results">'
        '<article class="card"><a href="/woning/a/"><h2>A</h2></a><span class="label">Te huur</span></article>'
        '<article class="card"><a href="/woning/r/"><h2>R</h2></a><span class="label"> Verhuurd\n</span></article>'
        '<article class="card"><a href="/woning/n/"><h2>N</h2></a></article></div>'
    )
    detail_a = (
        '<h1 class="title"> Kerkstraat 12 A </h1><div class="address">1234 AB, Den Haag</div>'
        '<div class="price">€ 1.750,- per maand</div><div class="kenmerken">'
        '<span class="woonoppervlakte"><span>Woonoppervlakte</span><span class="kenmerkValue">85 m²</span></span>'
        '<span class="aantal-kamers"><span>Aantal kamers</span><span class="kenmerkValue">3 kamers (2 slaapkamers)</span></span>'
        '</div><div class="description"><h3>Omschrijving</h3><p>Ruim  huis.</p><p>*English*</p><p>Big.</p></div>'
        '<div class="gallery"><img src="/m/1.jpg"><img data-src="https://cdn.zw.example/2.jpg"></div>'
    )
    t0 = dt.datetime(2024, 5, 1, 9)
    pages = [(f"{host}/aanbod/", index), (f"{host}/woning/a/", detail_a),
             (f"{host}/woning/r/", detail_a.replace("Kerkstraat", "Verhuurdstraat")),
             (f"{host}/woning/n/", '<div class="kenmerken"></div><div class="price">€ 900,- per maand</div>')]
    rows = [(i, "zonnewijk", "z1", u, u, 200, "text/html", "GET", None, b, t0) for i, (u, b) in enumerate(pages)]
    spark.createDataFrame(rows, RESPONSES_SCHEMA).write.parquet(os.path.join(root, "responses.parquet"))
    profile = [("zonnewijk", "Z", "www.zw.example", ["zw.example"], "class", "one_index", "card", "per_month", 40,
                None, f"{host}/woning/")]
    spark.createDataFrame(profile, SITE_PROFILES_SCHEMA).write.parquet(os.path.join(root, "site_profiles.parquet"))
    spark.createDataFrame([("zonnewijk", "z1", f"{host}/aanbod/")], START_URLS_SCHEMA).write.parquet(
        os.path.join(root, "start_urls.parquet")
    )
    output = str(tmp_path / "output")
    assert run_site_profile(spark, root, "zonnewijk", output=output).count() == 1
    assert spark.read.parquet(f"{output}/rejects").count() == 1
    run_site_profile(spark, root, "zonnewijk", steps=[lambda rows: rows.where("price > 9000")], output=output)
    assert spark.read.schema(LISTING_SCHEMA).parquet(f"{output}/listings").count() == 0  # an empty rerun clears old rows
    out = site_job(spark, root, ["zonnewijk"])
    listings = out.listings.collect()
    assert [r.url for r in listings] == [f"{host}/woning/a/"]
    a = listings[0]
    assert (a.id, a.title, a.street, a.streetnr) == (a.url, "Kerkstraat 12 A", "Kerkstraat", "12 A")
    assert (a.zipcode, a.city, a.price, a.livingsurface, a.rooms, a.bedrooms) == ("1234AB", "Den Haag", 1750, 85, 3, 2)
    assert a.description == "Ruim huis."
    assert a.photos == [f"{host}/m/1.jpg", "https://cdn.zw.example/2.jpg"]
    assert (a.status, a.countryid) == ("available", 1)
    rejects = out.rejects.collect()
    assert [(r.url, r.reasons) for r in rejects] == [(f"{host}/woning/n/", ["missing title"])]


def test_listings_with_some_columns_equal_the_whole_ones(spark, sf_small):
    from huurlens.plans.catalog import site_job
    from huurlens.plans.profiles import unused_fields

    assert unused_fields(["id", "price"]) == {"address", "pairs", "gallery", "paragraphs", "lat_text", "lon_text"}
    sites = ["heidehuis", "waddenhuur"]
    whole = site_job(spark, sf_small, sites).listings.collect()
    assert {r.source for r in whole} == set(sites)
    for columns in (["crawl_id", "id", "price"], ["crawl_id", "id", "city", "furnishedstate"]):
        some = site_job(spark, sf_small, sites, columns=columns).listings.collect()
        assert sorted(map(repr, map(tuple, some))) == sorted(repr(tuple(r[c] for c in columns)) for r in whole)


def test_page_captured_twice_counts_each_link_once_per_capture(spark):
    from huurlens.operators.pages import distinct_requests

    links = spark.createDataFrame(
        [("s", "c", "p", dt.datetime(2024, 1, day), "d", "detail", 3) for day in (1, 2)],
        "source string, crawl_id string, src_url string, page_at timestamp, dst_url string, kind string, pos int",
    )
    assert [(r.url, r.first_pos, r.n_links) for r in distinct_requests(links).collect()] == [("d", 3, 2)]


def test_resume_chain_is_one_pool(spark):
    from huurlens.plans.catalog import resume_pools

    crawls = spark.createDataFrame(
        [("a", "stopped", None), ("b", "stopped", "a"), ("c", "finished", "b"), ("alone", "stopped", None),
         ("x", "stopped", "y"), ("y", "stopped", "x"), ("done", "finished", None)],
        "crawl_id string, outcome string, resumes string",
    )
    assert {(r.crawl_id, r.pool_id) for r in resume_pools(crawls).collect()} == {("a", "a"), ("b", "a"), ("c", "a")}


def test_page_range_trusts_no_total(spark):
    from huurlens.operators.walks import walk_page_range

    pages = spark.createDataFrame([("c", f"u?_paged={n}", n) for n in (1, 2, 4)] + [("c", "u?_paged=03", 9)],
                                  "crawl_id string, url string, response_id long")
    totals = spark.createDataFrame([("s", "c", "u", 2_000_000_000)], "source string, crawl_id string, start_url string, total_pages int")
    assert sorted(r.page_no for r in walk_page_range(pages, totals).collect()) == [1, 2]


def test_unusable_responses_are_written_by_default(spark, base):
    folder = os.path.dirname(work_dir(spark, "any"))
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    usable = {r.response_id for r in store.scan_responses_job(spark, base).select("response_id").collect()}
    (written,) = (d for d in set(os.listdir(folder)) - before if d.startswith("quarantine-"))
    rows = spark.read.parquet(os.path.join(folder, written)).collect()
    assert usable == {1, 2, 3, 4}
    assert [(r.response_id, r.http_status) for r in rows] == [(99, 503)] and rows[0].reason
