"""Opening estimates per region and month, and stand-in listings made from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflows.functions.clock import as_of_literal, utc_iso_text

# Categories of the stand-in listings, in the order the sample generator lists them.
STAND_IN_CATEGORIES = ["IT", "Finance", "Manufacturing", "Healthcare", "Retail", "Education"]


def latest_estimates(estimates: DataFrame) -> DataFrame:
    """Per (region, period): the latest revision (greatest revised_at, then estimate_id)."""
    latest = F.max(F.struct("revised_at", "estimate_id", "openings", "source"))
    return (estimates.groupBy("state", "period")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("revisions"))
            .select("state", "period", "l.estimate_id", "l.openings", "l.source", "l.revised_at", "revisions"))


def expand_counts(estimates: DataFrame, divisor: int = 1000, cap: int = 50, seed: int = 42,
                  as_of: datetime | None = None) -> DataFrame:
    """One stand-in listing per `divisor` openings, at most `cap` per estimate.

    The category of row i is chosen by a seeded hash of (estimate_id, i), so the
    same seed gives the same choice on every run and every partitioning.
    """
    n = F.least(F.expr(f"openings div {int(divisor)}"), F.lit(cap))
    cats = F.array(*[F.lit(c) for c in STAND_IN_CATEGORIES])
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("estimate_id"), F.col("i")), F.lit(len(STAND_IN_CATEGORIES))) + 1
    created = utc_iso_text(as_of_literal(as_of))
    return (estimates.filter(F.col("openings").isNotNull())
            .withColumn("n", n)
            .filter(F.col("n") >= 1)
            .select("estimate_id", "state", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("i"))
            .select("estimate_id", F.col("i").cast("int").alias("i"),
                    F.concat(F.lit("Job "), (F.col("i") + 1).cast("string")).alias("title"),
                    F.concat(F.lit("Company "), F.col("i").cast("string")).alias("company"),
                    F.col("state").alias("location"), "state",
                    F.element_at(cats, pick.cast("int")).alias("category"),
                    F.lit(300000.0).alias("salary_min"), F.lit(800000.0).alias("salary_max"),
                    created.alias("created"), F.lit("").alias("url")))
