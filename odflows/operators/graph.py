"""The route graph: attraction scores by random walk, and reachability.

Both are iterative: every step is a join of the current table with the edge
table and an aggregate. Each step's result is written as a table in the shared
checkpoint folder and read back, so long iterations neither grow the plan nor
depend on executors that may be lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflows.operators.ordering import with_position
from odflows.sources.tables import materialize, shared_dir

DAMPING = 0.85


def _edges(routes: DataFrame) -> DataFrame:
    return routes.filter((F.col("migrants") > 0) & (F.col("origin") != F.col("destination"))) \
        .select(F.col("origin").alias("src"), F.col("destination").alias("dst"), "migrants")


def flow_pagerank(routes: DataFrame, damping: float = DAMPING, tol: float = 1e-9,
                  max_iter: int = 5_000, check_every: int = 12) -> DataFrame:
    """Stationary scores of a walk that follows flows with probability `damping`.

    From u the walk moves to v with probability damping * m(u, v) / out(u) and
    otherwise jumps to a uniform node; a node without outflow always jumps. The
    jump mass is the same for every node, so the scores are proportional to the
    y that solves y = 1 + S y with S = damping * P^T, normalised to sum to one.

    Each step is one join with the edges and one sum by node, whatever the size of the
    graph. As no entry of S is negative, a last step that changes no y by more than
    `tol` leaves every y within a relative error of `tol`. If `max_iter` steps don't get
    there, an error is raised.
    """
    shared_dir(routes.sparkSession)
    edges = materialize(_edges(routes).groupBy("src", "dst").agg(F.sum("migrants").alias("m")), "rank-edges")
    out = edges.groupBy("src").agg(F.sum("m").alias("out"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("state")).distinct()
    # Every node also has an edge of no weight to itself, so that each step keeps all nodes.
    steps = materialize(edges.join(out, "src").select("src", "dst", (F.lit(damping) * F.col("m") / F.col("out")).alias("w"))
                        .unionByName(nodes.select(F.col("state").alias("src"), F.col("state").alias("dst"),
                                                  F.lit(0.0).alias("w"))), "rank-steps")
    y = nodes.select("state", F.lit(1.0).alias("y"), F.lit(1.0).alias("old"))
    for _ in range(0, max_iter, check_every):
        for _ in range(check_every):
            came = F.max(F.when(F.col("src") == F.col("dst"), F.col("y")))
            y = (steps.join(y.select(F.col("state").alias("src"), "y"), "src").groupBy("dst")
                 .agg((F.lit(1.0) + F.sum(F.col("w") * F.col("y"))).alias("new"), came.alias("old"))
                 .select(F.col("dst").alias("state"), F.col("new").alias("y"), "old"))
        # The plan is cut here, and the stored scores survive the loss of an executor.
        y = materialize(y, "rank-scores")
        change = y.agg(F.max(F.abs(F.col("y") - F.col("old")))).first()[0]
        if change is None or change <= tol:
            break
    else:
        raise RuntimeError(f"the scores did not settle within {max_iter} steps")
    total = y.agg(F.sum("y").alias("t"))
    # A one-row total.
    scores = y.crossJoin(F.broadcast(total)).select("state", (F.col("y") / F.col("t")).alias("score"))
    ranked = with_position(scores, [F.col("score").desc(), F.col("state").asc()])
    return ranked.select("state", "score", F.col("rank").cast("int"))


def reachable_regions(routes: DataFrame, min_migrants: float = 100_000) -> DataFrame:
    """Every (source, target) joined by a path of edges with at least `min_migrants`, fewest hops.

    Breadth-first: each round extends the newest frontier by one edge and keeps
    only pairs not reached before. It ends when a round finds nothing new.
    """
    spark = routes.sparkSession
    shared_dir(spark)
    edges = (routes.filter((F.col("origin") != F.col("destination")) & (F.col("migrants") >= min_migrants))
             .select(F.col("origin").alias("src"), F.col("destination").alias("dst")).distinct())
    edges = materialize(edges, "reach-edges")
    frontier = edges.select(F.col("src").alias("source"), F.col("dst").alias("target"),
                            F.lit(1).alias("hops"))
    frontier = materialize(frontier.filter(F.col("source") != F.col("target")), "reach-frontier")
    reached = frontier
    hops = 1
    while frontier.limit(1).count() > 0:
        hops += 1
        step = (frontier.join(edges, frontier["target"] == edges["src"])
                .select(F.col("source"), F.col("dst").alias("target"))
                .filter(F.col("source") != F.col("target")).distinct())
        new = (step.join(reached.select("source", "target"), ["source", "target"], "left_anti")
               .withColumn("hops", F.lit(hops)))
        new = materialize(new, "reach-frontier")
        reached = materialize(reached.unionByName(new), "reach-reached")
        frontier = new
    return reached.select("source", "target", F.col("hops").cast("int"))


def labour_catchments(routes: DataFrame) -> DataFrame:
    """Group regions into labour-market areas around centres.

    A region follows the destination that most of its migrants go to, if more people move there
    than to the region itself (among equals, if its name comes first); otherwise it is a centre.
    As every step leads to a larger region, following never runs in a circle. Each round doubles
    the way that all regions have looked ahead, so a chain of n regions takes about log2(n) joins.
    """
    shared_dir(routes.sparkSession)
    edges = materialize(_edges(routes), "catchment-edges")
    inflow = edges.groupBy(F.col("dst").alias("state")).agg(F.sum("migrants").alias("inflow"))
    main = (edges.groupBy("src", "dst").agg(F.sum("migrants").alias("m")).groupBy(F.col("src").alias("state"))
            .agg(F.min(F.struct(-F.col("m"), F.col("dst").alias("to"))).alias("main")).select("state", "main.to"))
    sized = materialize(main.join(inflow, "state", "full").select("state", "to", F.coalesce("inflow", F.lit(0.0)).alias("inflow")),
                        "catchment-regions")
    target = sized.select(F.col("state").alias("to"), F.col("inflow").alias("to_inflow"))
    larger = (F.col("to_inflow") > F.col("inflow")) | ((F.col("to_inflow") == F.col("inflow")) & (F.col("to") < F.col("state")))
    follows = F.when(larger, F.col("to"))
    ahead = materialize(sized.join(target, "to", "left").select("state", "inflow", follows.alias("follows"))
                        .select("*", F.coalesce("follows", "state").alias("centre"),
                                F.col("follows").isNotNull().cast("int").alias("hops")), "catchment-steps")
    while True:
        further = ahead.select(F.col("state").alias("centre"), F.col("centre").alias("next"), F.col("hops").alias("more"))
        joined = materialize(ahead.join(further, "centre"), "catchment-steps")
        ahead = joined.select("state", "inflow", "follows", F.col("next").alias("centre"), (F.col("hops") + F.col("more")).alias("hops"))
        if joined.where("more > 0").isEmpty():
            return ahead
