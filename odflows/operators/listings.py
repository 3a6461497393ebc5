"""Views of the ingested listings: salaries, employers, categories and time series.

Listings grow with the crawls, so every view is a grouped aggregate with
partial (map-side) aggregation before its exchange; a hot region only adds
rows to partial aggregates, never a whole group to one task. Per-group top-k
uses a ranked window that Spark limits per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflows.functions.clock import IST_OFFSET_SECONDS, local_date

# Salary bands over salary_max, as (label, lower bound inclusive); 'none' is null or <= 0.
SALARY_BANDS = [("<300k", 0), ("300k-600k", 300_000), ("600k-1m", 600_000), ("1m+", 1_000_000)]


def category_share_by_state(category_counts: DataFrame) -> DataFrame:
    total = F.sum("count").over(Window.partitionBy("state"))
    return category_counts.select("state", "category", "count", (F.col("count") / total).alias("share"))


def salary_stats_by_state_category(listings: DataFrame) -> DataFrame:
    """Per (region, category): listings, listings with both salaries positive, and their stats."""
    ok = (F.col("salary_min") > 0) & (F.col("salary_max") > 0)
    return (listings.filter(F.col("state").isNotNull() & F.col("category").isNotNull())
            .groupBy("state", "category")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count(F.when(ok, 1)).alias("with_salary"),
                 F.min(F.when(ok, F.col("salary_min"))).alias("min_salary"),
                 F.max(F.when(ok, F.col("salary_max"))).alias("max_salary"),
                 F.avg(F.when(ok, F.col("salary_min"))).alias("mean_min"),
                 F.avg(F.when(ok, F.col("salary_max"))).alias("mean_max")))


def salary_bands(listings: DataFrame) -> DataFrame:
    """Listings per region and salary band of salary_max, with the band's share of the region."""
    s = F.col("salary_max")
    band = F.when(s.isNull() | (s <= 0), "none")
    for label, lower in reversed(SALARY_BANDS[1:]):
        band = band.when(s >= lower, label)
    band = band.otherwise(SALARY_BANDS[0][0])
    counts = (listings.filter(F.col("state").isNotNull())
              .groupBy("state", band.alias("band")).agg(F.count(F.lit(1)).alias("listings")))
    total = F.sum("listings").over(Window.partitionBy("state"))
    return counts.select("state", "band", "listings", (F.col("listings") / total).alias("share"))


def company_concentration(listings: DataFrame, k: int = 5) -> DataFrame:
    """Each region's k employers with the most listings and their share of its listings."""
    rows = listings.filter(F.col("state").isNotNull())
    totals = rows.groupBy("state").agg(F.count(F.lit(1)).alias("total"))
    per = (rows.filter(F.col("company").isNotNull() & (F.col("company") != ""))
           .groupBy("state", "company").agg(F.count(F.lit(1)).alias("listings")))
    w = Window.partitionBy("state").orderBy(F.col("listings").desc(), F.col("company").asc())
    top = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (top.join(totals, "state")
            .select("state", F.col("rank").cast("int").alias("rank"), "company", "listings",
                    (F.col("listings") / F.col("total")).alias("share")))


def daily_openings_by_state(detailed_listings: DataFrame, offset_seconds: int = IST_OFFSET_SECONDS) -> DataFrame:
    """Per region and local request day: listings, titled openings and crawls."""
    return (detailed_listings.filter(F.col("state").isNotNull())
            .withColumn("day", local_date(F.col("requested_at"), offset_seconds))
            .groupBy("state", "day")
            .agg(F.count(F.lit(1)).alias("listings"), F.count("title").alias("openings"),
                 F.count_distinct("crawl_id").alias("crawls")))


def openings_rolling_7day(daily: DataFrame) -> DataFrame:
    """Trailing seven-day openings per region; missing days count as zero."""
    day_no = F.unix_date("day")
    w = Window.partitionBy("state").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("state", "day", F.sum("openings").over(w).cast("bigint").alias("openings_7d"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_present"))


def listing_lifecycle(detailed_listings: DataFrame) -> DataFrame:
    """Per listing id: first and last sighting, crawls, sightings, and whether core fields changed."""
    rows = detailed_listings.filter(F.col("listing_id").isNotNull())

    def varies(c: str):
        has_null = F.count(F.lit(1)) > F.count(c)
        return (F.min(c) != F.max(c)) | (has_null & (F.count(c) > 0))

    changed = varies("title")
    for c in ("company", "category", "salary_min", "salary_max"):
        changed = changed | varies(c)
    return (rows.groupBy("listing_id")
            .agg(F.min(F.struct("requested_at", "fetch_id", "pos", "state")).alias("first"),
                 F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen"),
                 F.count_distinct("crawl_id").alias("crawls"), F.count(F.lit(1)).alias("sightings"),
                 F.coalesce(changed, F.lit(False)).alias("changed"))
            .select("listing_id", F.col("first.state").alias("state"), "first_seen", "last_seen",
                    "crawls", "sightings", "changed"))


def missing_crawls(provinces: DataFrame, job_pages: DataFrame, offset_seconds: int = IST_OFFSET_SECONDS) -> DataFrame:
    """Listed regions with no landed request on a day of the crawled span."""
    days = job_pages.select("state", local_date(F.col("requested_at"), offset_seconds).alias("day"))
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # The span is one row and the region list a fixed, small dimension.
    grid = (F.broadcast(provinces.select("state")).crossJoin(F.broadcast(span))
            .select("state", F.explode(F.sequence("lo", "hi")).alias("day")))
    seen = days.distinct()
    return grid.join(seen, ["state", "day"], "left_anti")


def estimate_vs_observed(latest: DataFrame, daily: DataFrame) -> DataFrame:
    """Latest monthly estimate against the titled listings observed that month."""
    observed = (daily.groupBy("state", F.date_format("day", "yyyy-MM").alias("period"))
                .agg(F.sum("openings").alias("observed")))
    est = latest.select("state", "period", F.col("openings").alias("estimate"))
    j = est.join(observed, ["state", "period"], "full_outer")
    return j.select("state", "period", "estimate",
                    F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
                    F.when(F.col("estimate") > 0, F.coalesce("observed", F.lit(0)) / F.col("estimate"))
                    .alias("ratio"))


def listings_upsert(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of sightings into the current-listings table by listing_id.

    The latest sighting wins (greatest requested_at, then fetch_id, then pos);
    first_seen and last_seen keep the extremes. Max and min are associative and
    idempotent, so merge order and repeated batches do not change the result.
    """
    fields = ["state", "title", "company", "location", "category", "salary_min", "salary_max", "created", "url"]
    incoming = (batch.filter(F.col("listing_id").isNotNull())
                .select("listing_id",
                        F.struct(F.col("requested_at").alias("k_at"), F.col("fetch_id").alias("k_fetch"),
                                 F.col("pos").alias("k_pos"), *fields).alias("latest"),
                        F.col("requested_at").alias("first_seen"), F.col("requested_at").alias("last_seen")))
    if current is not None:
        incoming = incoming.unionByName(current.select("listing_id", "latest", "first_seen", "last_seen"))
    return (incoming.groupBy("listing_id")
            .agg(F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen")))


def current_listings_view(merged: DataFrame) -> DataFrame:
    fields = ["state", "title", "company", "location", "category", "salary_min", "salary_max", "created", "url"]
    return merged.select("listing_id", *[F.col(f"latest.{f}").alias(f) for f in fields], "first_seen", "last_seen")


def repost_map(current: DataFrame) -> DataFrame:
    """Map each current listing to the first listing of the same advertisement.

    Listings of one region are the same advertisement if title and company are equal apart
    from case and surplus spaces. One without a title or company is its own.
    """
    def plain(name: str) -> Column:
        return F.lower(F.trim(F.regexp_replace(name, " +", " ")))
    named = (F.coalesce(plain("title"), F.lit("")) != "") & (F.coalesce(plain("company"), F.lit("")) != "")
    ad = F.when(named, F.struct("state", plain("title").alias("title"), plain("company").alias("company"),
                                F.lit("").alias("own"))).otherwise(
        F.struct("state", F.lit("").alias("title"), F.lit("").alias("company"), F.col("listing_id").alias("own")))
    rows = current.select("listing_id", "first_seen", ad.alias("ad"))
    ads = rows.groupBy("ad").agg(F.min(F.struct("first_seen", "listing_id")).alias("first"),
                                 F.count(F.lit(1)).alias("ids"))
    return rows.join(ads, "ad").select("listing_id", F.col("first.listing_id").alias("original_id"), "ids")


def market_openings(listings: DataFrame, latest_crawls: DataFrame) -> DataFrame:
    """Estimated openings per region and category: each category's share of the fetched listings times the total.

    The page cap leaves many listings unfetched, but the service reports how many there are. Only each
    region's latest crawl counts. A null category is a category of its own.
    """
    # Counted by crawl first, so that the join meets counts and not listings.
    counts = listings.groupBy("state", "crawl_id", "category").agg(F.count(F.lit(1)).alias("listings"))
    return (counts.join(latest_crawls, ["state", "crawl_id"])
            .select("state", "category", "listings", (F.col("listings") / F.col("fetched") * F.col("total")).alias("openings")))


def vacancy_turnover(current: DataFrame, offset_seconds: int = IST_OFFSET_SECONDS) -> DataFrame:
    """Per region and month: ads that appeared, ended and stayed online, and how long the ended ones ran.

    Listings of the same advertisement (see `repost_map`) are one ad, which runs from its first to
    its last sighting. Ads last seen in a region's last month may still be online and count as open.
    """
    def month(at: str) -> Column:
        return F.trunc(local_date(F.col(at), offset_seconds), "month")
    ads = (current.join(repost_map(current), "listing_id").groupBy("state", "original_id")
           .agg(F.min("first_seen").alias("start"), F.max("last_seen").alias("end")))
    days = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(86_400_000_000)

    def event(at: Column, opened: int, ended: int, length: Column) -> Column:
        return F.struct(at.alias("month"), F.lit(opened).alias("opened"), F.lit(ended).alias("ended"), length.alias("days"))
    events = (ads.select("state", F.inline(F.array(event(month("start"), 1, 0, F.lit(0.0)), event(month("end"), 0, 1, days))))
        .groupBy("state", "month").agg(*[F.sum(c).alias(c) for c in ("opened", "ended", "days")]))
    months = (events.groupBy("state").agg(F.min("month").alias("lo"), F.max("month").alias("last"))
              .select("state", "last", F.explode(F.expr("sequence(lo, last, interval 1 month)")).alias("month")))
    ended = F.when(F.col("month") < F.col("last"), F.col("ended")).otherwise(0)
    so_far = Window.partitionBy("state").orderBy("month")
    return (months.join(events, ["state", "month"], "left").fillna(0, ["opened", "ended", "days"])
            .withColumn("closed", ended)
            .select("state", F.date_format("month", "yyyy-MM").alias("month"), "opened", "closed",
                    F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open"),
                    F.when(F.col("closed") > 0, F.col("days") / F.col("closed")).alias("mean_days")))
