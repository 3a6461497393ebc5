"""Salaries for listings that state none, from what comparable advertisements offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPS = [["category", "title"], ["category"], []]  # the narrowest group with enough other ads counts
ENOUGH = 50


def _middle(ads: DataFrame, by: list[str]) -> DataFrame:
    """Per group the number `n` of ads with a salary and the levels `lo`, `hi` at the places n/2 and n/2 + 1.

    Ads are counted by level first, so no group is sorted as a whole.
    """
    counts = ads.where("level is not null").groupBy(*by, "level").agg(F.count(F.lit(1)).alias("ads"))
    upto = F.sum("ads").over(Window.partitionBy(*by).orderBy("level"))
    half = F.floor(F.sum("ads").over(Window.partitionBy(*by)) / 2)
    return (counts.withColumn("upto", upto).withColumn("half", half).groupBy(*by)
            .agg(F.sum("ads").alias("n"), F.min(F.when(F.col("upto") >= F.col("half"), F.col("level"))).alias("lo"),
                 F.min(F.when(F.col("upto") > F.col("half"), F.col("level"))).alias("hi")))


def _median_of_others(level: Column) -> Column:
    """The median level of a group without the ad itself, if it has one; of two middle levels the lower."""
    own = F.when(level > F.col("lo"), F.col("lo")).otherwise(F.col("hi"))
    return F.when(level.isNotNull(), own).when(F.col("n") % 2 == 0, F.col("lo")).otherwise(F.col("hi"))


def salary_estimates(current: DataFrame, reposts: DataFrame, enough: int = ENOUGH) -> DataFrame:
    """Per current listing the salary it states, and an estimate from other ads.

    `stated` is the middle of the salary range if both ends are above 0. The estimate is the median of
    the other ads with the same category and title, or of the category, or of all, whichever is the
    first group where `enough` others state a salary (for all ads, one is enough). Listings of the same
    advertisement (`reposts`, see `repost_map`) are one ad and never bear on their own estimate.
    Salaries are compared in steps of a thousandth.
    """
    stated = F.when((F.col("salary_min") > 0) & (F.col("salary_max") > 0), (F.col("salary_min") + F.col("salary_max")) / 2)
    rows = current.join(reposts.select("listing_id", "original_id"), "listing_id").withColumn("stated", stated)
    ads = rows.groupBy("original_id").agg(
        F.coalesce(F.min("category"), F.lit("")).alias("category"), F.coalesce(F.min(F.lower(F.trim("title"))), F.lit("")).alias("title"),
        F.round(F.avg(F.log("stated")), 3).alias("level"))
    found = ads.withColumn("estimate", F.lit(None).cast("double"))
    others = F.col("n") - F.col("level").isNotNull().cast("int")
    for by in GROUPS:
        middle = _middle(ads, by)
        # Without columns to group by, the middle is one row.
        joined = found.join(middle, by, "left") if by else found.join(F.broadcast(middle), how="left")
        new = F.when(others >= (enough if by else 1), F.exp(_median_of_others(F.col("level"))))
        found = joined.withColumn("estimate", F.coalesce("estimate", new)).drop("n", "lo", "hi")
    return rows.join(found.select("original_id", "estimate"), "original_id").select("listing_id", "stated", "estimate")
