"""A rent index that a changing mix of homes does not move."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huurlens.plans.analytics import home_ids, listings_with_start
from huurlens.session import cut_lineage
from huurlens.sources.responses import read_table


def fit_levels(moves: Mapping[tuple[dt.date, dt.date], tuple[int, float]]) -> dict[dt.date, float]:
    """The level of each month that fits all price changes best by least squares; 0 in the earliest month.

    ``moves`` has the number of changes from one month to another and their sum.  Months that no chain of
    changes links to the earliest one have no level.
    """
    if not moves:
        return {}
    linked = {min(earlier for earlier, _ in moves)}
    while more := {month for pair in moves if linked.intersection(pair) for month in pair} - linked:
        linked |= more
    months = sorted(linked)
    at = {month: i for i, month in enumerate(months)}
    weights, sums = np.zeros((len(months), len(months))), np.zeros(len(months))
    for (earlier, later), (n, change) in moves.items():
        if earlier in at:
            a, b = at[earlier], at[later]
            weights[[a, b], [a, b]] += n
            weights[[a, b], [b, a]] -= n
            sums[b] += change
            sums[a] -= change
    return dict(zip(months, [0.0, *np.linalg.solve(weights[1:, 1:], sums[1:]).tolist()]))


def repeat_offer_index(prices: DataFrame) -> DataFrame:
    """The rent index by month from homes priced in several months, 100 in the earliest of them.

    ``prices`` has one ``price`` for each ``home_id`` and ``month``.  Spark adds up the price changes between each two
    months; only these sums, whose number depends on the calendar and not on the homes, are fitted on the driver.
    """
    history = Window.partitionBy("home_id").orderBy("month")
    steps = prices.select("month", F.lag("month").over(history).alias("since"), F.ln(F.col("price") / F.lag("price").over(history)).alias("change"))
    sums = steps.groupBy("since", "month").agg(F.count("*").alias("n"), F.sum("change").alias("change")).collect()
    levels = fit_levels({(s["since"], s["month"]): (s["n"], s["change"]) for s in sums if s["since"]})
    rows = []
    for month in sorted({s["month"] for s in sums}):
        here = [s for s in sums if s["month"] == month]
        index = 100 * float(np.exp(levels[month])) if month in levels else None
        rows.append((month, sum(s["n"] for s in here), sum(s["n"] for s in here if s["since"]), index))
    return prices.sparkSession.createDataFrame(rows, "month date, n_homes long, n_pairs long, rent_index double")


def rent_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rent index over the offers of all sites and portals; homes are told by their address."""
    columns = ["source", "id", "crawl_id", "zipcode", "street", "streetnr", "city", "price", "at"]
    listed = listings_with_start(spark, base, "zipcode", "street", "streetnr", "city", "price").withColumn("at", F.col("started_at")).select(columns)
    portals = read_table(spark, base, "portal_listings").dropDuplicates(["record_id"]).select(
        F.col("portal").alias("source"), F.col("record_id").cast("string").alias("id"), F.lit(None).cast("string").alias("crawl_id"),
        "zipcode", "street", F.col("house_number").alias("streetnr"), "city", "price", F.col("listed_at").alias("at"))
    offers = cut_lineage(listed.unionByName(portals), "offers")
    priced = offers.where("price > 0 and at is not null").join(home_ids(offers).select("source", "id", "home_id"), ["source", "id"])
    return repeat_offer_index(priced.groupBy("home_id", F.trunc("at", "month").alias("month")).agg(F.avg("price").alias("price")))
