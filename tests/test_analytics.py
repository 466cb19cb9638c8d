"""Listing reports against brute-force Python versions, on made-up listings and crawls."""

import datetime as dt
import os

import pytest

from huurlens.plans import analytics
from huurlens.plans.sites import SiteOutput
from huurlens.schema import CRAWLS_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA, REJECT_SCHEMA

CRAWLS = [
    ("c1", "a", dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11), "finished", None, "t"),
    ("c2", "a", dt.datetime(2024, 1, 5, 10), None, "failed", None, "t"),
    ("c3", "a", dt.datetime(2024, 1, 9, 10), dt.datetime(2024, 1, 9, 12), "finished", None, "t"),
    ("c4", "a", dt.datetime(2024, 2, 1, 10), dt.datetime(2024, 2, 1, 12), "finished", None, "t"),
    ("d1", "b", dt.datetime(2024, 1, 3, 10), dt.datetime(2024, 1, 3, 11), "finished", None, "t"),
]
# (crawl, id, price, city)
ROWS = [
    ("c1", "x", 1000, "Delft"), ("c1", "y", 900, "Delft"), ("c1", "z", None, "Leiden"),
    ("c2", "x", 1100, "Delft"),
    ("c3", "x", 1200, "Delft"), ("c3", "z", 800, "Leiden"), ("c3", "w", 700, " Delft "),
    ("c4", "x", 1200, "Delft"), ("c4", "w", None, "Delft"),
    ("d1", "x", 999, "Delft"),
]


@pytest.fixture()
def made_up(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    spark.createDataFrame(CRAWLS, CRAWLS_SCHEMA).write.parquet(os.path.join(base, "crawls.parquet"))
    source = {c[0]: c[1] for c in CRAWLS}
    rows = []
    for crawl, lid, price, city in ROWS:
        row = {c: None for c in LISTING_COLUMNS}
        row.update(source=source[crawl], crawl_id=crawl, id=lid, url=lid, status="available", countryid=1,
                   price=price, city=city, photos=[])
        rows.append(row)
    listings = spark.createDataFrame(rows, LISTING_SCHEMA)
    out = SiteOutput(listings, spark.createDataFrame([], REJECT_SCHEMA))
    monkeypatch.setattr(analytics, "all_sites", lambda spark, base, crawl_map=None: out)
    return base


def test_listing_changes(spark, made_up):
    got = sorted(
        (r.crawl_id, r.prev_crawl_id, r.id, r.change_type, r.old_price, r.new_price)
        for r in analytics.listing_changes(spark, made_up).collect()
    )
    finished = {c[0]: c for c in CRAWLS if c[4] == "finished"}
    by_crawl = {}
    for crawl, lid, price, _ in ROWS:
        if crawl in finished:
            by_crawl.setdefault(crawl, {})[lid] = price
    want = []
    for src in ("a", "b"):
        order = sorted((c for c in finished.values() if c[1] == src), key=lambda c: (c[2], c[0]))
        for prev, cur in zip(order, order[1:]):
            p, c = by_crawl.get(prev[0], {}), by_crawl.get(cur[0], {})
            for lid in c.keys() - p.keys():
                want.append((cur[0], prev[0], lid, "new", None, c[lid]))
            for lid in p.keys() - c.keys():
                want.append((cur[0], prev[0], lid, "gone", p[lid], None))
            for lid in c.keys() & p.keys():
                if p[lid] is not None and c[lid] is not None and p[lid] != c[lid]:
                    want.append((cur[0], prev[0], lid, "repriced", p[lid], c[lid]))
    assert got == sorted(want)


def test_price_history(spark, made_up):
    got = sorted((r.source, r.id, r.changed_at, r.price, r.prev_price)
                 for r in analytics.price_history(spark, made_up).collect())
    start = {c[0]: (c[1], c[2]) for c in CRAWLS}
    obs = {}
    for crawl, lid, price, _ in ROWS:
        if price is not None:
            src, at = start[crawl]
            obs.setdefault((src, lid), []).append((at, crawl, price))
    want = []
    for (src, lid), seq in obs.items():
        prev = None
        for at, _, price in sorted(seq):
            if prev is None or price != prev:
                want.append((src, lid, at, price, prev))
            prev = price
    assert got == sorted(want)


def test_lifetimes_and_daily_supply(spark, made_up):
    life = {(r.source, r.id): r for r in analytics.listing_lifetimes(spark, made_up).collect()}
    assert life[("a", "x")].n_crawls == 4 and life[("a", "x")].days_listed == 31
    assert (life[("a", "x")].min_price, life[("a", "x")].max_price) == (1000, 1200)
    supply = {(r.city, r.day): r for r in analytics.daily_supply(spark, made_up).collect()}
    assert supply[("Delft", dt.date(2024, 1, 1))].n == 2
    assert supply[("Delft", dt.date(2024, 1, 3))].n == 1
    # 2024-01-09: two listings that day (" Delft " strips to Delft), one each on 01-03 and 01-05
    assert supply[("Delft", dt.date(2024, 1, 9))].n == 2
    assert supply[("Delft", dt.date(2024, 1, 9))].rolling7 == pytest.approx((2 + 1 + 1) / 7)
    assert supply[("Delft", dt.date(2024, 1, 5))].rolling7 == pytest.approx((2 + 1 + 1) / 7)


def test_cross_site_duplicates_brute_force(spark, tmp_path, monkeypatch):
    import random

    rng = random.Random(3)
    base = str(tmp_path)
    crawls, rows = [], []
    day0 = dt.datetime(2024, 1, 1)
    for i in range(30):
        src = "abc"[i % 3]
        crawls.append((f"k{i}", src, day0 + dt.timedelta(days=rng.randint(0, 120), hours=rng.randint(0, 23)),
                       None, "finished", None, "t"))
    spark.createDataFrame(crawls, CRAWLS_SCHEMA).write.parquet(os.path.join(base, "crawls.parquet"))
    addresses = [("1234 AB", "12"), ("1234ab", "12 "), ("5678 CD", "3a"), ("5678CD", "3 A"), ("9999 ZZ", None)]
    for i in range(120):
        crawl = crawls[rng.randrange(len(crawls))]
        z, n = addresses[rng.randrange(len(addresses))]
        row = {c: None for c in LISTING_COLUMNS}
        row.update(source=crawl[1], crawl_id=crawl[0], id=f"id{i % 40}", url=f"u{i}", status="available",
                   countryid=1, price=rng.choice([None, 1000, 1500, 2000]), zipcode=z, streetnr=n, photos=[])
        rows.append(row)
    out = SiteOutput(spark.createDataFrame(rows, LISTING_SCHEMA), spark.createDataFrame([], REJECT_SCHEMA))
    monkeypatch.setattr(analytics, "all_sites", lambda spark, base, crawl_map=None: out)
    got = {(r.zipcode, r.streetnr): r for r in analytics.cross_site_duplicates(spark, base).collect()}

    start = {c[0]: c[2] for c in crawls}
    keyed = []
    for r in rows:
        if r["zipcode"] and r["streetnr"] and r["streetnr"].strip():
            key = (r["zipcode"].replace(" ", "").upper(), r["streetnr"].replace(" ", "").lower())
            keyed.append((key, r["source"], r["id"], start[r["crawl_id"]], r["price"]))
    hits = {}
    for a in keyed:
        for b in keyed:
            if a[0] == b[0] and a[1] != b[1] and abs((a[3] - b[3]).total_seconds()) <= 14 * 86400:
                hits.setdefault(a[0], set()).add(a)
    assert hits and set(got) == set(hits)
    for key, members in hits.items():
        prices = [m[4] for m in members if m[4] is not None]
        assert got[key].sources == sorted({m[1] for m in members})
        assert got[key].n_listings == len({(m[1], m[2]) for m in members})
        assert (got[key].min_price, got[key].max_price) == ((min(prices), max(prices)) if prices else (None, None))
