"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflows.sources.tables import materialize


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with `low`, the smallest neighbour of a, or a itself.

    The smallest neighbours are stored first, so that adaptive execution can split the links of a hub.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(materialize(low, "smallest"), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked node (columns a and b of `links`), `component`, the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of steps grows with
    the logarithm of the graph's size. Every step's links are stored, so a lost executor
    costs no more than the step.
    """
    def both_ways(x: DataFrame) -> DataFrame:
        return x.select("a", "b").unionByName(x.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def state(x: DataFrame) -> tuple:
        return tuple(x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before, now = None, state(links)
    while now != before and now[0]:
        larger = (_with_smallest(both_ways(links)).where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        larger = materialize(larger, "links")
        smaller = _with_smallest(larger)
        links = materialize(smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionByName(smaller.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, now = now, state(links)
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(ends.select(F.col("component").alias("node"), "component").distinct())
