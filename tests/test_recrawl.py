"""Fetch plans of made-up crawls."""

import datetime as dt
import random

from huurlens.plans.recrawl import incremental_crawl_plan, plan_fetches

SCHEMA = "source string, crawl_id string, started_at timestamp, url string, card struct<text string, available_mark boolean>, response_id long"


def test_plan_looks_back_at_the_last_crawl_that_stored_the_page(spark):
    rng = random.Random(5)
    crawls = [("s", f"c{i}", dt.datetime(2024, 1, 1 + i // 2)) for i in range(8)] + [("t", "d1", dt.datetime(2023, 1, 1))]
    rows = [(*crawl, url, (rng.choice(["A", "B", None]), True), rng.choice([None, rng.randrange(1000)]))
            for crawl in crawls for url in "uvwxyz" if rng.random() < 0.8]

    def plan(rows):
        return {(r.source, r.crawl_id, r.url): (r.action, r.reason, r.reuse_response_id) for r in plan_fetches(spark.createDataFrame(rows, SCHEMA)).collect()}

    want = {}
    for source, crawl, at, url, card, _ in rows:
        past = [r for r in rows if (r[0], r[3]) == (source, url) and (r[2], r[1]) < (at, crawl) and r[5] is not None]
        last = max(past, key=lambda r: (r[2], r[1]), default=None)
        want[source, crawl, url] = ("fetch", "new", None) if not last else ("reuse", "same", last[5]) if last[4] == card else ("fetch", "changed", None)
    assert plan(rows) == want
    early = plan([r for r in rows if r[1] < "c5"])
    assert early.items() <= want.items()  # later crawls change no earlier plan


def test_plan_of_stored_crawls(spark, data_dir):
    rows = incremental_crawl_plan(spark, f"{data_dir}/sf0.01").collect()
    assert len({(r.crawl_id, r.url) for r in rows}) == len(rows)
    assert {r.reason for r in rows} == {"new", "same", "changed"}
    assert all((r.action == "reuse") == (r.reuse_response_id is not None) for r in rows)


def test_card_text_leaves_the_badge_out():
    from huurlens.operators.html import read_page

    page = '<div class="results"><article><span class="label">Nieuw</span><h2>Laan  1</h2>\n<p>€ 900</p></article></div>'
    assert [card["text"] for card in read_page(page, None)["cards"]] == ["Laan 1 € 900"]
