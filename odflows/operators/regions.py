"""Region-level views of the route totals: balances, shares, top sets and zones.

Route totals hold one row per ordered pair of region keys, so every view here
works on a table that grows with the region vocabulary, not with the raw data.
Per-region windows are partitioned by the region; global orders use the
distributed position helper or a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflows.functions.flowmath import pressure
from odflows.operators.ordering import top_k, with_position


def _non_self(routes: DataFrame) -> DataFrame:
    return routes.filter(F.col("origin") != F.col("destination"))


def net_migration_by_state(routes: DataFrame) -> DataFrame:
    """Per region key: migrants arriving, leaving and moving within it, and the net gain."""
    self_route = F.col("origin") == F.col("destination")
    parts = routes.select(
        F.explode(F.array(
            F.struct(F.col("destination").alias("state"),
                     F.when(~self_route, F.col("migrants")).alias("inflow"),
                     F.lit(None).cast("double").alias("outflow"),
                     F.when(self_route, F.col("migrants")).alias("within")),
            F.struct(F.col("origin").alias("state"),
                     F.lit(None).cast("double").alias("inflow"),
                     F.when(~self_route, F.col("migrants")).alias("outflow"),
                     F.lit(None).cast("double").alias("within")))).alias("p"))
    zero = F.lit(0.0)
    return (parts.groupBy(F.col("p.state").alias("state"))
            .agg(F.coalesce(F.sum("p.inflow"), zero).alias("inflow"),
                 F.coalesce(F.sum("p.outflow"), zero).alias("outflow"),
                 F.coalesce(F.sum("p.within"), zero).alias("within"))
            .withColumn("net", F.col("inflow") - F.col("outflow")))


def route_reciprocity(routes: DataFrame) -> DataFrame:
    """Pairs of regions with flows both ways, comparing the two directions."""
    ab = routes.filter(F.col("origin") < F.col("destination")).select(
        F.col("origin").alias("region_a"), F.col("destination").alias("region_b"), F.col("migrants").alias("ab"))
    ba = routes.filter(F.col("origin") > F.col("destination")).select(
        F.col("destination").alias("region_a"), F.col("origin").alias("region_b"), F.col("migrants").alias("ba"))
    both = ab.join(ba, ["region_a", "region_b"])
    lo, hi = F.least("ab", "ba"), F.greatest("ab", "ba")
    return both.select("region_a", "region_b", "ab", "ba",
                       (F.col("ab") + F.col("ba")).alias("gross"),
                       (F.col("ab") - F.col("ba")).alias("net_ab"),
                       F.when(hi == 0, F.lit(1.0)).otherwise(lo / hi).alias("ratio"))


def top_origins_per_destination(routes: DataFrame, k: int = 3) -> DataFrame:
    """For each destination, its k largest origins and their share of its inflow."""
    w = Window.partitionBy("destination").orderBy(F.col("migrants").desc(), F.col("origin").asc())
    total = F.sum("migrants").over(Window.partitionBy("destination"))
    return (_non_self(routes)
            .withColumn("rank", F.row_number().over(w))
            .withColumn("total", total)
            .filter(F.col("rank") <= k)
            .select("destination", F.col("rank").cast("int").alias("rank"), "origin", "migrants",
                    F.when(F.col("total") != 0, F.col("migrants") / F.col("total")).alias("share")))


def origin_outflow_shares(routes: DataFrame) -> DataFrame:
    """For each origin, each destination's share of its outgoing migrants."""
    total = F.sum("migrants").over(Window.partitionBy("origin"))
    return (_non_self(routes).withColumn("total", total)
            .select("origin", "destination", "migrants",
                    F.when(F.col("total") != 0, F.col("migrants") / F.col("total")).alias("share")))


def top_region_matrix(flows: DataFrame, k: int = 12) -> DataFrame:
    """Routes among the k regions with the most inter-regional traffic, with both ends' ranks."""
    moves = _non_self(flows).select("origin", "destination", "migrants")
    traffic = (moves.select(F.explode(F.array("origin", "destination")).alias("region"), "migrants")
               .groupBy("region").agg(F.sum("migrants").alias("traffic")))
    top = top_k(traffic, [F.col("traffic").desc(), F.col("region").asc()], k).select("region", "rank")
    # The top set has at most k rows.
    o = F.broadcast(top.select(F.col("region").alias("origin"), F.col("rank").cast("int").alias("origin_rank")))
    d = F.broadcast(top.select(F.col("region").alias("destination"),
                               F.col("rank").cast("int").alias("destination_rank")))
    return moves.join(o, "origin").join(d, "destination").select(
        "origin", "destination", "migrants", "origin_rank", "destination_rank")


def destination_pressure(routes: DataFrame, openings: DataFrame) -> DataFrame:
    """Per destination: inflow from other regions, its openings and migrants per opening."""
    inflow = (routes.groupBy("destination")
              .agg(F.coalesce(F.sum(F.when(F.col("origin") != F.col("destination"), F.col("migrants"))),
                              F.lit(0.0)).alias("inflow")))
    jobs = openings.select(F.col("state").alias("destination"), "job_openings")
    joined = (inflow.join(jobs, "destination", "left")
              .withColumn("job_openings", F.coalesce("job_openings", F.lit(0).cast("bigint")))
              .withColumn("pressure", pressure(F.col("inflow"), F.col("job_openings"))))
    ranked = with_position(joined, [F.col("pressure").desc(), F.col("destination").asc()])
    return ranked.select("destination", "inflow", "job_openings", "pressure", F.col("rank").cast("int"))


def zone_rollup(provinces: DataFrame, openings: DataFrame, routes: DataFrame) -> DataFrame:
    """Openings and migration per zone of the region list; unknown keys form the null zone.

    The region list is a fixed, small dimension, so it is broadcast.
    """
    zones = F.broadcast(provinces.select("state", "zone"))
    oz = zones.select(F.col("state").alias("origin"), F.col("zone").alias("oz"))
    dz = zones.select(F.col("state").alias("destination"), F.col("zone").alias("dz"))
    r = routes.join(oz, "origin", "left").join(dz, "destination", "left")
    same = F.col("oz").eqNullSafe(F.col("dz"))
    parts = r.select(F.explode(F.array(
        F.struct(F.col("oz").alias("zone"), F.when(same, F.col("migrants")).alias("internal"),
                 F.lit(None).cast("double").alias("inflow"),
                 F.when(~same, F.col("migrants")).alias("outflow")),
        F.struct(F.col("dz").alias("zone"), F.lit(None).cast("double").alias("internal"),
                 F.when(~same, F.col("migrants")).alias("inflow"),
                 F.lit(None).cast("double").alias("outflow")))).alias("p")).select("p.*")
    flow = parts.groupBy("zone").agg(F.sum("internal").alias("internal"), F.sum("inflow").alias("inflow"),
                                     F.sum("outflow").alias("outflow"))
    jobs = (openings.join(zones, "state", "left").groupBy("zone")
            .agg(F.sum("job_openings").alias("openings")))
    listed = provinces.select("zone").distinct()
    keyed = listed.unionByName(flow.select("zone")).unionByName(jobs.select("zone")).distinct()
    j = jobs.select(F.col("zone").alias("jz"), "openings")
    f = flow.select(F.col("zone").alias("fz"), "internal", "inflow", "outflow")
    out = (keyed.join(j, keyed["zone"].eqNullSafe(j["jz"]), "left")
           .join(f, keyed["zone"].eqNullSafe(f["fz"]), "left"))
    zero = F.lit(0.0)
    return out.select("zone",
                      F.coalesce("openings", F.lit(0)).cast("bigint").alias("openings"),
                      F.coalesce("internal", zero).alias("internal"),
                      F.coalesce("inflow", zero).alias("inflow"),
                      F.coalesce("outflow", zero).alias("outflow"))


def sector_density(category_counts: DataFrame, sectors: list[str] | None = None) -> DataFrame:
    """Openings per region within the chosen sectors and each region's share of their total."""
    kept = category_counts if sectors is None else category_counts.filter(F.col("category").isin(sectors))
    per_state = kept.groupBy("state").agg(F.sum("count").cast("bigint").alias("openings"))
    total = kept.agg(F.sum("count").alias("total"))
    # A one-row global total.
    return per_state.crossJoin(F.broadcast(total)).select(
        "state", "openings", (F.col("openings") / F.col("total")).alias("share"))
