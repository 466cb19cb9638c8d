"""Page walks and stop rules on small page tables built in the test (A = available, R = rented)."""

from huurlens.operators import walks

PAGE_DDL = (
    "source string, crawl_id string, url string, response_id bigint, is_index boolean, "
    "next_hrefs array<string>, pagination_hrefs array<string>, volgende_hrefs array<string>"
)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_DDL)


def test_walk_next_links_stops_on_loop(spark):
    base = "https://s.example/aanbod/"
    rows = [
        ("s", "c1", base, 1, True, ["/aanbod/page/2/"], [], []),
        ("s", "c1", base + "page/2/", 2, True, ["/aanbod/page/3/#x"], [], []),
        ("s", "c1", base + "page/3/", 3, True, ["/aanbod/"], [], []),  # loops back to page 1
        ("s", "c2", base, 4, True, ["/aanbod/page/2/"], [], []),  # page 2 of c2 was never stored
        ("s", "c3", base, 5, True, [], [], []),
    ]
    starts = spark.createDataFrame([("s", c, base) for c in ("c1", "c2", "c3")], "source string, crawl_id string, url string")
    got = walks.walk_next_links(_pages(spark, rows), starts).orderBy("crawl_id", "page_no").collect()
    assert [(r.crawl_id, r.page_no, r.response_id) for r in got] == [
        ("c1", 1, 1), ("c1", 2, 2), ("c1", 3, 3), ("c2", 1, 4), ("c3", 1, 5),
    ]


def _counts(spark, pattern):
    """Pages of one crawl from a pattern like 'ARA|RR|A' (empty segment = empty page)."""
    rows = []
    for i, page in enumerate(pattern.split("|"), start=1):
        n = len(page)
        rows.append(("s", "c", i, n, page.count("R"), n == page.count("R")))
    return spark.createDataFrame(rows, "source string, crawl_id string, page_no int, n_links long, n_rented long, all_rented boolean")


def test_stop_at_rented_page(spark):
    kept = walks.stop_at_rented_page(_counts(spark, "ARA|RR|A")).collect()
    assert [r.page_no for r in kept] == [1]
    kept = walks.stop_at_rented_page(_counts(spark, "A||A")).collect()
    assert [r.page_no for r in kept] == [1]
    assert walks.stop_at_rented_page(_counts(spark, "R|A")).count() == 0


def test_page_status_counts_keeps_empty_pages(spark):
    walked = spark.createDataFrame(
        [("s", "c", 1, 10), ("s", "c", 2, 11)], "source string, crawl_id string, page_no int, response_id bigint"
    )
    cards = spark.createDataFrame(
        [(10, 0, " Verhuurd "), (10, 1, "Beschikbaar"), (10, 2, None)], "response_id bigint, pos int, status_raw string"
    )
    got = {r.page_no: r for r in walks.page_status_counts(walked, cards).collect()}
    assert (got[1].n_links, got[1].n_rented, got[1].all_rented) == (3, 1, False)
    assert (got[2].n_links, got[2].n_rented, got[2].all_rented) == (0, 0, True)


def test_take_until_rented_across_pages(spark):
    cards = spark.createDataFrame(
        [("c", 1, 0, False), ("c", 1, 1, True), ("c", 1, 2, False), ("c", 2, 0, False)],
        "crawl_id string, page_no int, pos int, has_verhuurd boolean",
    )
    kept = walks.take_until_rented(cards).collect()
    assert [(r.page_no, r.pos) for r in kept] == [(1, 0)]


def _numbered_pages(spark, sizes):
    card = {"pos": 0, "link": "/w/", "title": "t", "status_raw": None, "available_mark": False, "has_verhuurd": False}
    rows = [
        ("s", "c", f"https://s.example/h/?_paged={n}", 100 + n, True, [card] * size)
        for n, size in sizes
    ]
    schema = "source string, crawl_id string, url string, response_id bigint, is_index boolean, cards array<struct<pos:int,link:string,title:string,status_raw:string,available_mark:boolean,has_verhuurd:boolean>>"
    return spark.createDataFrame(rows, schema)


def test_take_until_empty_page(spark):
    starts = spark.createDataFrame([("s", "c", "https://s.example/h/?_paged=1")], "source string, crawl_id string, url string")
    got = walks.take_until_empty_page(_numbered_pages(spark, [(1, 2), (2, 1), (3, 0), (4, 2)]), starts).collect()
    assert sorted(r.page_no for r in got) == [1, 2]
    got = walks.take_until_empty_page(_numbered_pages(spark, [(1, 2), (3, 1)]), starts).collect()
    assert [r.page_no for r in got] == [1]


def test_walk_page_range_cuts_at_gap(spark):
    pages = spark.createDataFrame(
        [("c", "https://t.example/a/?_paged=1", 1), ("c", "https://t.example/a/?_paged=2", 2),
         ("c", "https://t.example/a/?_paged=4", 4)],
        "crawl_id string, url string, response_id bigint",
    )
    totals = spark.createDataFrame(
        [("t", "c", "https://t.example/a/", 4), ("t", "d", "https://t.example/a/", None)],
        "source string, crawl_id string, start_url string, total_pages int",
    )
    got = walks.walk_page_range(pages, totals).orderBy("page_no").collect()
    assert [r.page_no for r in got] == [1, 2]


def test_zip_link_status_shifts_badges(spark):
    card = "struct<pos:int,link:string,title:string,status_raw:string,available_mark:boolean,has_verhuurd:boolean>"
    df = spark.createDataFrame(
        [("c", "p", True, [(0, "/a", "", None, False, False), (1, "/b", "", "Verhuurd", False, True)], ["Verhuurd"])],
        f"crawl_id string, url string, is_index boolean, cards array<{card}>, badges array<string>",
    )
    got = walks.zip_link_status(df).orderBy("i").collect()
    assert [(r.link, r.badge) for r in got] == [("/a", "Verhuurd"), ("/b", None)]
