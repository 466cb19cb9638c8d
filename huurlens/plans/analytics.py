"""Reports over the stacked listing table, the crawl log and the response store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huurlens.functions.text import ustrip
from huurlens.operators import pages as page_ops
from huurlens.operators.components import connected_components
from huurlens.plans.catalog import all_sites
from huurlens.plans.store import _distinct_requests
from huurlens.session import cut_lineage, work_dir
from huurlens.sources.responses import NOT_BLANK, read_profiles, read_start_urls, read_table, scan_responses, usable

DAY_SECONDS = 86_400


def listings_with_start(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Listing rows with their crawl's ``started_at`` and ``outcome``.

    With ``columns``, of the other listing columns only source, id and crawl are kept, which is much faster.
    """
    sites = all_sites(spark, base)
    listings = (sites.only("source", "id", "crawl_id", *columns) if columns else sites).listings
    crawls = read_table(spark, base, "crawls").select("crawl_id", "started_at", "outcome")
    return listings.join(crawls, "crawl_id", "left")


def listing_changes(spark: SparkSession, base: str) -> DataFrame:
    """New, gone and repriced listings between consecutive finished crawls of a source."""
    crawls = read_table(spark, base, "crawls").where(F.col("outcome") == "finished")
    w = Window.partitionBy("source").orderBy("started_at", "crawl_id")
    pairs = crawls.select("source", "crawl_id", F.lag("crawl_id").over(w).alias("prev_crawl_id")).where(
        F.col("prev_crawl_id").isNotNull()
    )
    listings = all_sites(spark, base).only("source", "crawl_id", "id", "price").listings
    listings = cut_lineage(listings.groupBy("source", "crawl_id", "id").agg(F.first("price", ignorenulls=True).alias("price")), "prices")
    cur = listings.join(pairs, ["source", "crawl_id"]).select(
        "source", "crawl_id", "prev_crawl_id", "id", F.col("price").alias("new_price"), F.lit(True).alias("in_cur")
    )
    prev = listings.withColumnRenamed("crawl_id", "prev_crawl_id").join(pairs, ["source", "prev_crawl_id"]).select(
        "source", "crawl_id", "prev_crawl_id", "id", F.col("price").alias("old_price"), F.lit(True).alias("in_prev")
    )
    both = cur.join(prev, ["source", "crawl_id", "prev_crawl_id", "id"], "full_outer")
    change = (
        F.when(F.col("in_prev").isNull(), F.lit("new"))
        .when(F.col("in_cur").isNull(), F.lit("gone"))
        .when(
            F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price")),
            F.lit("repriced"),
        )
    )
    return both.select(
        "source", "crawl_id", "prev_crawl_id", "id", change.alias("change_type"), "old_price", "new_price"
    ).where(F.col("change_type").isNotNull())


def listing_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """First and last crawl a listing appeared in, the number of crawls and its price range."""
    rows = listings_with_start(spark, base, "price")
    agg = rows.groupBy("source", "id").agg(
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
        F.countDistinct("crawl_id").alias("n_crawls"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    days = F.floor(
        (F.unix_timestamp("last_seen") - F.unix_timestamp("first_seen")) / F.lit(DAY_SECONDS)
    ).cast("int")
    return agg.select("source", "id", "first_seen", "last_seen", "n_crawls", days.alias("days_listed"),
                      "min_price", "max_price")


def crawl_health(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: responses by outcome, retries, redirects, copies, listings and rejects."""
    crawls = read_table(spark, base, "crawls")
    resp = scan_responses(spark, base)
    narrow = resp.select(
        "crawl_id", "response_id", "url", "http_status",
        (F.col("final_url") != F.col("url")).alias("redirected"),
        (F.col("http_status").between(200, 299) & F.coalesce(F.col("body").rlike(NOT_BLANK), F.lit(False))).alias("ok"),
    )
    rows = narrow.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_records"))
    once = narrow.dropDuplicates(["response_id"])
    per_crawl = once.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if("ok").alias("n_ok"),
        F.count_if(F.col("http_status").between(400, 499)).alias("n_client_err"),
        F.count_if(F.col("http_status").between(500, 599)).alias("n_server_err"),
        F.count_if("redirected").alias("n_redirected"),
    )
    retried = (
        once.groupBy("crawl_id", "url").agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") > 1).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_retried_urls"))
    )
    out = all_sites(spark, base).only("crawl_id")
    n_listings = out.listings.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_listings"))
    n_rejects = out.rejects.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_rejects"))
    joined = crawls.select("crawl_id", "source", "outcome", "started_at", "ended_at")
    for part in (rows, per_crawl, retried, n_listings, n_rejects):
        joined = joined.join(part, "crawl_id", "left")
    counts = ["n_records", "n_distinct", "n_ok", "n_client_err", "n_server_err", "n_redirected", "n_retried_urls",
              "n_listings", "n_rejects"]
    duration = (F.unix_timestamp("ended_at") - F.unix_timestamp("started_at")).cast("long")
    return joined.select(
        "crawl_id", "source", "outcome",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        duration.alias("duration_s"),
    )


def rent_by_city_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rent figures per city over distinct listings (latest crawl in the month)."""
    rows = listings_with_start(spark, base, "city", "price", "livingsurface").withColumn("month", F.trunc("started_at", "month"))
    w = Window.partitionBy("source", "id", "month").orderBy(F.col("started_at").desc(), F.col("crawl_id").desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    per_m2 = F.when(
        F.col("price").isNotNull() & (F.col("livingsurface") > 0), F.col("price") / F.col("livingsurface")
    )
    return latest.groupBy(ustrip(F.col("city")).alias("city"), "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(per_m2).alias("mean_price_m2"),
    )


def _address_key(listings: DataFrame) -> DataFrame:
    zipcode = F.upper(F.regexp_replace(F.col("zipcode"), r"(?U)\s", ""))
    number = F.lower(F.regexp_replace(F.col("streetnr"), r"(?U)\s", ""))
    return listings.withColumn("k_zip", zipcode).withColumn("k_nr", number).where(
        F.col("k_zip").isNotNull() & (F.col("k_zip") != "") & F.col("k_nr").isNotNull() & (F.col("k_nr") != "")
    )


def cross_site_duplicates(spark: SparkSession, base: str, days: int = 14) -> DataFrame:
    """Address keys offered by more than one site within ``days`` of each other.

    No pairs of listings are formed.  Listings collapse first to distinct
    (address, source, crawl start) events, whose number per address is bounded by
    the crawl count, not the listing count.  Events are then matched inside fixed
    ``days``-wide time buckets and their neighbours, so each join group holds one
    address's crawls of a few weeks.
    """
    rows = _address_key(listings_with_start(spark, base, "zipcode", "streetnr", "price"))
    bucket_s = days * DAY_SECONDS
    events = rows.select("k_zip", "k_nr", "source", "started_at").distinct().withColumn(
        "t", F.unix_timestamp("started_at")
    ).withColumn("b", F.floor(F.col("t") / bucket_s))
    probe = events.select(
        "k_zip", "k_nr", F.col("source").alias("o_source"), F.col("t").alias("o_t"),
        F.explode(F.array(F.col("b") - 1, F.col("b"), F.col("b") + 1)).alias("b"),
    )
    matched = events.join(probe, ["k_zip", "k_nr", "b"]).where(
        (F.col("source") != F.col("o_source")) & (F.abs(F.col("t") - F.col("o_t")) <= bucket_s)
    ).select("k_zip", "k_nr", "source", "started_at").distinct()
    hits = rows.join(matched, ["k_zip", "k_nr", "source", "started_at"], "left_semi")
    return hits.groupBy(F.col("k_zip").alias("zipcode"), F.col("k_nr").alias("streetnr")).agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.countDistinct("source", "id").alias("n_listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).where(F.size("sources") >= 2)


def price_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per price change of a listing (and one for its first known price)."""
    rows = listings_with_start(spark, base, "price").where(F.col("price").isNotNull())
    w = Window.partitionBy("source", "id").orderBy("started_at", "crawl_id")
    prev = F.lag("price").over(w)
    return rows.select(
        "source", "id", F.col("started_at").alias("changed_at"), "price", prev.alias("prev_price")
    ).where(F.col("prev_price").isNull() | (F.col("prev_price") != F.col("price")))


def source_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per source and month of crawl start: crawls, responses, links, listings, uncached links."""
    crawls = read_table(spark, base, "crawls").withColumn("month", F.trunc("started_at", "month"))
    cm = crawls.select("crawl_id", "month")
    resp = scan_responses(spark, base)
    n_resp = resp.select("crawl_id", "response_id").join(cm, "crawl_id").groupBy("month", "crawl_id").agg(
        F.countDistinct("response_id").alias("r")
    )
    requests = _distinct_requests(spark, base)
    uncached = page_ops.uncached_links(requests, resp)
    listings = all_sites(spark, base).only("crawl_id", "id").listings.distinct()

    def per_crawl(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("crawl_id").agg(F.count(F.lit(1)).alias(name))

    joined = crawls.select("source", "month", "crawl_id", "outcome")
    for part in (n_resp.select("crawl_id", F.col("r").alias("n_responses")), per_crawl(requests, "n_links"),
                 per_crawl(uncached, "n_uncached"), per_crawl(listings, "n_listings")):
        joined = joined.join(part, "crawl_id", "left")
    agg = joined.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("n_crawls"),
        F.count_if(F.col("outcome") == "finished").alias("n_finished"),
        F.coalesce(F.sum("n_responses"), F.lit(0)).cast("long").alias("n_responses"),
        F.coalesce(F.sum("n_links"), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.sum("n_uncached"), F.lit(0)).cast("long").alias("n_uncached"),
        F.coalesce(F.sum("n_listings"), F.lit(0)).cast("long").alias("n_listings"),
    )
    coverage = F.when(F.col("n_links") > 0, 1 - F.col("n_uncached") / F.col("n_links"))
    return agg.withColumn("coverage", coverage.cast("double"))


def daily_supply(spark: SparkSession, base: str) -> DataFrame:
    """Distinct listings seen available per city and day, with a 7-calendar-day mean."""
    rows = listings_with_start(spark, base, "city").select(
        ustrip(F.col("city")).alias("city"), F.to_date("started_at").alias("day"), "source", "id"
    )
    daily = rows.groupBy("city", "day").agg(F.countDistinct("source", "id").alias("n"))
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01"))
    w = Window.partitionBy("city").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("rolling7", F.sum("n").over(w) / F.lit(7.0))


def approx_rent_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate rent quartiles and 90th percentile per city over distinct listings.

    ``percentile_approx`` keeps a mergeable sketch per city (partial per task), so a
    large city never gathers its raw prices in one place; ``accuracy`` 10,000 bounds
    the rank error to 0.01% of n.
    """
    rows = listings_with_start(spark, base, "city", "price").where(F.col("price").isNotNull())
    w = Window.partitionBy("source", "id").orderBy(F.col("started_at").desc(), F.col("crawl_id").desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = latest.groupBy(ustrip(F.col("city")).alias("city")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.where(F.col("city").isNotNull()).select(
        "city", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])]
    )


def link_reachability(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages reachable from each crawl's start URL over captured links, with hop counts.

    Breadth-first: each round joins the frontier with the edge table and drops pages
    already reached, until no new page is found.  Each round is written once, beside the earlier ones.
    """
    pages = cut_lineage(page_ops.html_pages(spark, base, latest=False, only="index"), "pages")
    profiles = read_profiles(spark, base)
    links = page_ops.filter_domains(page_ops.page_links(pages), profiles)
    nodes = usable(scan_responses(spark, base)).select("crawl_id", "url").distinct()
    edges = links.select("crawl_id", F.col("src_url").alias("url"), F.col("dst_url").alias("dst")).distinct()
    edges = cut_lineage(edges.join(nodes.withColumnRenamed("url", "dst"), ["crawl_id", "dst"], "left_semi"), "edges")
    nodes = cut_lineage(nodes, "nodes")
    starts = read_start_urls(spark, base).select("crawl_id", "url").distinct()
    folder, hops = work_dir(spark, "reach"), 0
    frontier = starts.join(nodes, ["crawl_id", "url"], "left_semi")
    while True:
        frontier.write.parquet(f"{folder}/hops={hops}")
        reached = spark.read.schema("crawl_id string, url string, hops int").parquet(folder)
        frontier = spark.read.schema("crawl_id string, url string").parquet(f"{folder}/hops={hops}")
        if frontier.isEmpty():
            return reached
        found = frontier.join(edges, ["crawl_id", "url"]).select("crawl_id", F.col("dst").alias("url")).distinct()
        frontier = found.join(reached.select("crawl_id", "url"), ["crawl_id", "url"], "left_anti")
        hops += 1


def _norm_street(c: Column) -> Column:
    s = F.lower(F.coalesce(c, F.lit("")))
    s = F.regexp_replace(s, r"^\s*(tweede|2e) ", "2e ")
    s = F.regexp_replace(s, r"str(\.|\s*$)", "straat")
    return F.regexp_replace(s, r"[^a-z0-9]", "")


def home_ids(records: DataFrame) -> DataFrame:
    """Which home each record is about: ``source``, ``id``, ``home_id`` and ``address_key``.

    ``records`` has ``source``, ``id``, ``crawl_id`` and the address.  Those that share a normalised zipcode and number,
    or street, number and last word of the city, belong to one home, also through others.  Only addresses are
    linked, not records, so a home with very many of them is a few rows.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("crawl_id", c)))[c].alias(c) for c in ("zipcode", "street", "streetnr", "city")]
    listing = records.groupBy("source", "id").agg(*latest)
    number = F.lower(F.regexp_replace(F.coalesce(F.col("streetnr"), F.lit("")), r"(?U)\s", ""))
    zipcode = F.upper(F.regexp_replace("zipcode", r"(?U)\s", ""))
    city = F.regexp_extract(F.lower(ustrip(F.col("city"))), r"(?U)(\S+)$", 1)
    street = _norm_street(F.col("street"))
    keyed = cut_lineage(listing.select(
        "source", "id", F.when((zipcode != "") & (number != ""), F.concat_ws("|", zipcode, number)).alias("by_zipcode"),
        F.when((street != "") & (number != "") & (city != ""), F.concat_ws("|", street, number, city)).alias("by_street")), "identity")
    homes = connected_components(keyed.select("by_zipcode", "by_street"))
    address = F.coalesce("by_zipcode", "by_street")
    home = F.coalesce("component", address, F.concat_ws("|", F.lit("record"), "source", "id"))
    return keyed.join(homes, address == F.col("node"), "left").select(
        "source", "id", F.sha2(home, 256).substr(1, 16).alias("home_id"), F.col("by_zipcode").alias("address_key"))


def listing_identity(spark: SparkSession, base: str) -> DataFrame:
    """Groups the listings of all sites and crawls into homes by their address."""
    return home_ids(all_sites(spark, base).only("source", "crawl_id", "id", "zipcode", "street", "streetnr", "city").listings)
