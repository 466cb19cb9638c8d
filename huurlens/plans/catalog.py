"""Site job entry points: one site, every site stacked, pooled resume runs, a named profile."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huurlens.plans.feedsites import FEED_JOBS
from huurlens.plans.profiles import FEED_DETAIL_SITES, HTML_SITES, TYPED_SITES, unused_fields
from huurlens.plans.sites import SiteOutput, html_site_job
from huurlens.schema import LISTING_COLUMNS, LISTING_SCHEMA, REJECT_SCHEMA, conform
from huurlens.session import cut_lineage, work_dir
from huurlens.sources.responses import read_profiles, read_table
from huurlens.sources.sinks import overwrite_source, write_listings

Step = Callable[[DataFrame], DataFrame]
Records = Callable[[SparkSession, str], SiteOutput]


def site_job(
    spark: SparkSession, base: str, sources: Sequence[str], crawl_map: DataFrame | None = None, columns: Sequence[str] = LISTING_COLUMNS
) -> SiteOutput:
    """Listings and rejects of the typed sites in ``sources`` (HTML sites share one plan).

    The listings have the ``columns`` named; page fields that none of them needs are not read.
    """
    unused = unused_fields(columns)
    outputs: list[SiteOutput] = []
    html = [s for s in sources if s in HTML_SITES]
    if html:
        outputs.append(html_site_job(spark, base, html, crawl_map, unused))
    for s in sources:
        if s in FEED_DETAIL_SITES:
            outputs.append(FEED_JOBS[s](spark, base, crawl_map, unused=unused))
        elif s in FEED_JOBS:
            outputs.append(FEED_JOBS[s](spark, base, crawl_map))
    unknown = [s for s in sources if s not in HTML_SITES and s not in FEED_JOBS]
    if unknown:
        raise ValueError(f"no typed site job for {unknown}")
    listings = outputs[0].listings
    rejects = conform(outputs[0].rejects, REJECT_SCHEMA)
    for o in outputs[1:]:
        listings = listings.unionByName(o.listings)
        rejects = rejects.unionByName(conform(o.rejects, REJECT_SCHEMA))
    return SiteOutput(listings.select(*columns), rejects)


def site_listings(spark: SparkSession, base: str, source: str, output: str | None = None) -> DataFrame:
    """Listings of one site; they and its rejects are written to ``output`` or a new folder."""
    return write_site_output(site_job(spark, base, [source]), output or work_dir(spark, "site"), [source])


class AllSites(SiteOutput):
    """Output of every typed site.  The sites are run when it is first used, so that a job that
    asks for :meth:`only` some columns reads no other page fields."""

    def __init__(self, spark: SparkSession, base: str, crawl_map: DataFrame | None):
        self.run = partial(site_job, spark, base, TYPED_SITES, crawl_map)

    @cached_property
    def _whole(self) -> SiteOutput:
        return self.run()

    @property
    def listings(self) -> DataFrame:
        return self._whole.listings

    @property
    def rejects(self) -> DataFrame:
        return self._whole.rejects

    def only(self, *columns: str) -> SiteOutput:
        return self.run(columns=columns)


def all_sites(spark: SparkSession, base: str, crawl_map: DataFrame | None = None) -> SiteOutput:
    """Every typed site over all responses, stacked; no cross-site merging."""
    return AllSites(spark, base, crawl_map)


def all_sites_listings(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Listings of every site; they and the rejects are written to ``output`` or a new folder."""
    return write_site_output(all_sites(spark, base), output or work_dir(spark, "sites"), TYPED_SITES)


def listing_rejects(spark: SparkSession, base: str) -> DataFrame:
    return all_sites(spark, base).rejects


def write_site_output(out: SiteOutput, path: str, sources: Sequence[str]) -> DataFrame:
    """Write listings (``path/listings``) and rejects (``path/rejects``) by source; return the listings.

    The output of every source in ``sources`` is replaced, also when it has no rows this
    time; other sources' output stays.
    """
    listings, rejects = cut_lineage(out.listings, "listings"), cut_lineage(out.rejects, "rejects")
    for rows, target in ((listings, f"{path}/listings"), (rejects, f"{path}/rejects")):
        write_listings(rows, target)
        present = {r["source"] for r in rows.select("source").distinct().collect()}
        for source in sources:
            if source not in present:
                overwrite_source(rows, target, source)
    return listings


def run_site_profile(
    spark: SparkSession,
    base: str,
    source: str = "zonnewijk",
    steps: Sequence[Step] = (),
    output: str | None = None,
    records: Records | None = None,
) -> DataFrame:
    """Run one named site profile, then each post-processing step in order.

    A site that the library doesn't know brings its own ``records``, a function of ``(spark, base)`` that
    returns its listings and rejects; ``operators.fields`` reads whatever fields its pages have.  Any other
    unknown source fails before a response is read.  The listings (after the steps)
    and rejects are written to ``output``, or to a new folder when none is given.
    """
    if records:
        out = records(spark, base)
    else:
        if source not in TYPED_SITES:
            raise ValueError(f"unknown site profile {source!r}")
        if read_profiles(spark, base).where(F.col("source") == source).isEmpty():
            raise ValueError(f"site profile {source!r} is not in site_profiles")
        out = site_job(spark, base, [source])
    listings = out.listings
    for step in steps:
        listings = step(listings)
    return write_site_output(SiteOutput(listings, conform(out.rejects, REJECT_SCHEMA)), output or work_dir(spark, "site"), [source])


_POOL_SQL = """
WITH RECURSIVE pool (crawl_id, pool_id, path) AS (
  SELECT crawl_id, crawl_id, array(crawl_id) FROM {heads}
  UNION ALL
  SELECT c.crawl_id, p.pool_id, concat(p.path, array(c.crawl_id))
  FROM {crawls} c JOIN pool p ON c.resumes = p.crawl_id
  WHERE NOT array_contains(p.path, c.crawl_id)
)
SELECT crawl_id, pool_id FROM pool
"""


def resume_pools(crawls: DataFrame) -> DataFrame:
    """crawl_id → pool_id for stopped crawls and the runs that resume them, chains followed.

    A chain starts at a stopped crawl that some run resumes and that resumes no crawl of the
    log itself; crawls that resume each other in a circle form no pool.

    The result is materialised once, so later joins and size checks read a small table.
    """
    spark = crawls.sparkSession
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    log = crawls.select("crawl_id", "outcome", "resumes").distinct()
    resumed = log.select(F.col("resumes").alias("crawl_id")).distinct()
    later = log.join(log.select(F.col("crawl_id").alias("resumes")), "resumes", "left_semi").select("crawl_id")
    heads = log.where("outcome = 'stopped'").join(resumed, "crawl_id", "left_semi").join(later, "crawl_id", "left_anti")
    pools = spark.sql(_POOL_SQL, crawls=log, heads=heads.select("crawl_id"))
    return cut_lineage(pools.dropDuplicates(["crawl_id"]), "pools")


def crawl_resume_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings of stopped crawls pooled with their resume runs, as one capture each."""
    crawls = read_table(spark, base, "crawls")
    pools = resume_pools(crawls)
    pooled_sources = [
        r["source"] for r in crawls.join(pools, "crawl_id").select("source").distinct().collect()
    ]
    sources = [s for s in TYPED_SITES if s in pooled_sources]
    if not sources:
        return spark.createDataFrame([], LISTING_SCHEMA)
    return site_job(spark, base, sources, crawl_map=pools).listings


def latest_site_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per source, the listings of its latest finished crawl, or of a later stopped crawl
    pooled with its resume runs.

    The wanted captures are chosen from the crawl log first; the site jobs then run
    once, over the responses of those captures only.
    """
    crawls = read_table(spark, base, "crawls")
    pools = resume_pools(crawls)
    pool_start = crawls.join(pools, crawls["crawl_id"] == pools["pool_id"]).select(
        crawls["source"], pools["pool_id"].alias("crawl_id"), crawls["started_at"]
    ).dropDuplicates(["crawl_id"])
    finished = crawls.where(F.col("outcome") == "finished").join(pools.select("crawl_id"), "crawl_id", "left_anti")
    candidates = finished.select("source", "crawl_id", "started_at").unionByName(pool_start)
    w = Window.partitionBy("source").orderBy(F.col("started_at").desc(), F.col("crawl_id").desc())
    chosen = candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        F.col("crawl_id").alias("pool_id")
    )
    members = pools.join(chosen, "pool_id").select("crawl_id", "pool_id")
    single = chosen.join(pools.select(F.col("pool_id").alias("p")), chosen["pool_id"] == F.col("p"), "left_anti")
    crawl_map = members.unionByName(single.select(F.col("pool_id").alias("crawl_id"), "pool_id"))
    crawl_map = cut_lineage(crawl_map, "snapshot-crawls")
    return site_job(spark, base, list(TYPED_SITES), crawl_map=crawl_map).listings


# One entry point per site profile.


def site_zonnewijk(spark: SparkSession, base: str) -> DataFrame:
    """Listings of zonnewijk: one index page per crawl; cards kept unless their badge is a rented status."""
    return site_listings(spark, base, "zonnewijk")


def site_grachtzicht(spark: SparkSession, base: str) -> DataFrame:
    """Listings of grachtzicht: next-link walk; stops at the first all-rented index page; card badges."""
    return site_listings(spark, base, "grachtzicht")


def site_meerwonen(spark: SparkSession, base: str) -> DataFrame:
    """Listings of meerwonen: feed records for rent and available, completed from their detail pages."""
    return site_listings(spark, base, "meerwonen")


def site_duinrand(spark: SparkSession, base: str) -> DataFrame:
    """Listings of duinrand: next-link walk until an empty page; kept when the detail page is available."""
    return site_listings(spark, base, "duinrand")


def site_polderhuis(spark: SparkSession, base: str) -> DataFrame:
    """Listings of polderhuis: first two feed pages, records not rented, flattened."""
    return site_listings(spark, base, "polderhuis")


def site_waddenhuur(spark: SparkSession, base: str) -> DataFrame:
    """Listings of waddenhuur: available monthly-rent feed records completed from detail pages."""
    return site_listings(spark, base, "waddenhuur")


def site_kanaalhof(spark: SparkSession, base: str) -> DataFrame:
    """Listings of kanaalhof: next-link walk; kept when the detail page is available; price required."""
    return site_listings(spark, base, "kanaalhof")


def site_vestingrelo(spark: SparkSession, base: str) -> DataFrame:
    """Listings of vestingrelo: first 100 POST feed records that are available, with built URLs."""
    return site_listings(spark, base, "vestingrelo")


def site_heidehuis(spark: SparkSession, base: str) -> DataFrame:
    """Listings of heidehuis: next-link walk; cards marked AVAILABLE; table-row labels."""
    return site_listings(spark, base, "heidehuis")


def site_linderhof(spark: SparkSession, base: str) -> DataFrame:
    """Listings of linderhof: first pagination link walk with cycle guard; card badges; list-item labels."""
    return site_listings(spark, base, "linderhof")


def site_bosrandwonen(spark: SparkSession, base: str) -> DataFrame:
    """Listings of bosrandwonen: walk by 'Volgende' links; detail price cell not '- verhuurd -'."""
    return site_listings(spark, base, "bosrandwonen")


def site_torenvast(spark: SparkSession, base: str) -> DataFrame:
    """Listings of torenvast: pages 1..total_pages from the start page script; all-rented stop; detail status."""
    return site_listings(spark, base, "torenvast")
