"""The flow table: work-migration routes joined to the openings at both ends.

Aggregation comes before the joins (routes and openings are each reduced to one
row per key), so the joins only see small tables. The openings table is built
once and used for both ends; Spark reuses the exchange. No join side is forced
to broadcast: adaptive execution broadcasts what turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflows.functions.flowmath import HIGH_FROM, MEDIUM_FROM, pressure, volume_tier
from odflows.operators.ordering import top_k, with_position

FLOW_COLUMNS = ["origin", "destination", "migrants", "dest_job_openings", "origin_job_openings",
                "migration_pressure", "volume_category"]


def route_totals(migration: DataFrame) -> DataFrame:
    """Work migrants per ordered (origin, destination); null keys dropped, all-null sums 0.0."""
    return (migration.filter(F.col("origin").isNotNull() & F.col("destination").isNotNull())
            .groupBy("origin", "destination")
            .agg(F.coalesce(F.sum(F.col("persons").cast("double")), F.lit(0.0)).alias("migrants")))


def openings_by_state(listings: DataFrame) -> DataFrame:
    """Listings with a non-null title per region ('' counts); every sighting counts."""
    return (listings.filter(F.col("state").isNotNull())
            .groupBy("state").agg(F.count("title").alias("job_openings")))


def openings_by_state_category(listings: DataFrame) -> DataFrame:
    """Listing rows per observed (region, category); null keys dropped."""
    return (listings.filter(F.col("state").isNotNull() & F.col("category").isNotNull())
            .groupBy("state", "category").agg(F.count(F.lit(1)).alias("count")))


def flow_table(routes: DataFrame, openings: DataFrame, high: float = HIGH_FROM, medium: float = MEDIUM_FROM,
               per: tuple[str, ...] = ()) -> DataFrame:
    """One row per route with openings at both ends, pressure index and volume tier.

    With `per`, both inputs also have these columns, and openings count only where they agree.
    """
    dest = openings.select(*per, F.col("state").alias("destination"),
                           F.col("job_openings").alias("dest_job_openings"))
    orig = openings.select(*per, F.col("state").alias("origin"),
                           F.col("job_openings").alias("origin_job_openings"))
    zero = F.lit(0).cast("bigint")
    joined = (routes.join(dest, [*per, "destination"], "left").join(orig, [*per, "origin"], "left")
              .withColumn("dest_job_openings", F.coalesce("dest_job_openings", zero))
              .withColumn("origin_job_openings", F.coalesce("origin_job_openings", zero)))
    return joined.select(
        *per, "origin", "destination", "migrants", "dest_job_openings", "origin_job_openings",
        pressure(F.col("migrants"), F.col("dest_job_openings")).alias("migration_pressure"),
        volume_tier(F.col("migrants"), high, medium).alias("volume_category"))


def daily_flow_tables(routes: DataFrame, daily_openings: DataFrame, days: DataFrame) -> DataFrame:
    """The flow table of each day: every route on every day of `days`, with that day's openings (state, day, openings)."""
    openings = daily_openings.select("day", "state", F.col("openings").alias("job_openings"))
    return flow_table(routes.crossJoin(days.select("day").distinct()), openings, per=("day",))


def route_order():
    return [F.col("migrants").desc(), F.col("origin").asc(), F.col("destination").asc()]


def rank_routes(flows: DataFrame) -> DataFrame:
    """All routes with their 1-based position by migrants, then origin, then destination."""
    return with_position(flows, route_order()).select("rank", *FLOW_COLUMNS)


def top_routes(flows: DataFrame, k: int = 10) -> DataFrame:
    """The k routes carrying the most migrants; ties at the cut fall by origin, destination."""
    return top_k(flows, route_order(), k).select("rank", *FLOW_COLUMNS)


def routes_by_volume(flows: DataFrame, categories: list[str] | None = None,
                     min_migrants: float = 0) -> DataFrame:
    """Routes whose tier is in `categories` and that carry at least `min_migrants`."""
    categories = ["high", "medium", "low"] if categories is None else categories
    return flows.filter(F.col("volume_category").isin(categories)
                        & (F.col("migrants") >= F.lit(min_migrants)))


def rank_state_categories(category_counts: DataFrame) -> DataFrame:
    """Region-category counts with their position by count, then state, then category."""
    order = [F.col("count").desc(), F.col("state").asc(), F.col("category").asc()]
    return with_position(category_counts, order).select("rank", "state", "category", "count")
