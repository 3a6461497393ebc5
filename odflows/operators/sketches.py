"""Approximate distinct counts and quantiles with bounded error.

HyperLogLog++ and Greenwald-Khanna sketches are mergeable, so each task builds
a partial sketch and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01      # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def distinct_listings_approx(listings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (listings.filter(F.col("listing_id").isNotNull() & F.col("state").isNotNull())
            .groupBy("state").agg(F.approx_count_distinct("listing_id", rsd).alias("distinct_ids")))


def salary_quantiles_approx(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("salary_max", [0.5, 0.9], accuracy)
    return (listings.filter(F.col("category").isNotNull() & (F.col("salary_max") > 0))
            .groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def route_pressure_quantiles_approx(flows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("migration_pressure", [0.25, 0.5, 0.75], accuracy)
    return (flows.groupBy("volume_category").agg(F.count(F.lit(1)).alias("routes"), q.alias("q"))
            .select("volume_category", "routes", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def crawl_latency_quantiles(job_pages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per region, quantiles of the seconds between requesting a page and receiving it; redelivered copies count once."""
    delay = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / 1e6
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (job_pages.select("fetch_id", "state", delay.alias("delay")).distinct()
            .groupBy("state").agg(F.count(F.lit(1)).alias("pages"), q.alias("q"), F.max("delay").alias("max_delay_s"))
            .select("state", "pages", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                    F.col("q")[2].alias("p99_s"), "max_delay_s"))
