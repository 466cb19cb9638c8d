"""The rent index against a fit over single pairs, and homes told by made-up addresses."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from huurlens.plans.analytics import home_ids
from huurlens.plans.rentindex import fit_levels, rent_index, repeat_offer_index

MONTHS = [dt.date(2024, m, 1) for m in range(1, 11)]
SCHEMA = "home_id string, month date, price double"


def index(spark, rows):
    return {r.month: (r.n_homes, r.n_pairs, r.rent_index) for r in repeat_offer_index(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_index_equals_a_fit_over_all_pairs(spark):
    rng = random.Random(6)
    rows = [(f"h{h}", month, float(rng.randrange(700, 2500))) for h in range(40) for month in MONTHS[1:8] if rng.random() < 0.4]
    rows += [("late", month, price) for month, price in zip(MONTHS[8:], (900.0, 950.0))]  # tied to no other month
    rows += [("once", MONTHS[0], 800.0)]
    pairs = []
    for home in {r[0] for r in rows}:
        own = sorted(r[1:] for r in rows if r[0] == home)
        pairs += list(zip(own, own[1:]))
    linked = [p for p in pairs if p[1][0] < MONTHS[8]]
    design = np.zeros((len(linked), 7))
    for i, ((earlier, _), (later, _)) in enumerate(linked):
        design[i, MONTHS.index(later) - 1], design[i, MONTHS.index(earlier) - 1] = 1, -1
    levels = np.linalg.lstsq(design[:, 1:], np.array([math.log(b[1] / a[1]) for a, b in linked]), rcond=None)[0]
    got = index(spark, rows)
    assert [got[m][2] for m in MONTHS[1:8]] == pytest.approx([100, *100 * np.exp(levels)])
    assert [got[m][2] for m in (MONTHS[0], *MONTHS[8:])] == [None] * 3
    assert {m: v[:2] for m, v in got.items()} == {m: (sum(r[1] == m for r in rows), sum(p[1][0] == m for p in pairs)) for m in got}
    more = index(spark, [*rows, ("new", MONTHS[3], 9000.0)])  # a home priced once moves nothing
    assert [more[m][2] for m in MONTHS[1:8]] == pytest.approx([got[m][2] for m in MONTHS[1:8]])


def test_no_offers(spark):
    assert fit_levels({}) == {} and index(spark, []) == {}


def test_homes_are_told_by_either_address(spark):
    rows = [
        ("a", "1", "c1", "1234 AB", "Kerkstraat", "12 A", "Den Haag"), ("b", "1", "c1", None, " KERKSTR. ", "12a", "haag"),
        ("b", "2", "c1", "1234ab", None, "12a", None), ("b", "3", "c1", "1234ab", None, "13", None),
        ("c", "1", "c1", None, None, None, None), ("c", "2", "c1", None, None, None, None),
        ("c", "3", "c1", " ", "Kerkstraat", "12a", "Ede"),
    ]
    homes = {(r.source, r.id): r.home_id for r in home_ids(spark.createDataFrame(
        rows, "source string, id string, crawl_id string, zipcode string, street string, streetnr string, city string")).collect()}
    assert homes["a", "1"] == homes["b", "1"] == homes["b", "2"] and len(set(homes.values())) == 5


def test_rent_index_of_stored_offers(spark, sf_small):
    rows = sorted(rent_index(spark, sf_small).collect())
    assert rows[0].n_pairs == 0 and any(r.rent_index == 100 for r in rows) and sum(r.n_pairs for r in rows) > 0
