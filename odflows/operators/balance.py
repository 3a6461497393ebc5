"""Flows as they would be if migration pressure were the same at every destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflows.sources.tables import materialize


def balance_flows(regions: DataFrame, routes: DataFrame, openings: DataFrame, tol: float = 1e-8,
                  max_steps: int = 2_000, check_every: int = 8) -> DataFrame:
    """Scale the flows between all pairs of `regions` so that people arrive in proportion to the openings.

    Iterative proportional fitting: each step scales the rows so that every origin keeps its number of
    migrants, then the columns so that all destinations have the same number of arrivals per opening
    (with one opening added). Every pair starts with one migrant added, so a solution always exists,
    and there is just one. Routes that are missing or negative count as 0.

    The steps end when `check_every` of them change no destination's factor by more than `tol`, relatively;
    if `max_steps` don't get there, an error is raised. Origins without migrants have only 0.0.
    """
    states = regions.select("state").distinct()
    # Every ordered pair of regions is a row of the result.
    pairs = states.select(F.col("state").alias("origin")).crossJoin(states.select(F.col("state").alias("destination")))
    known = routes.select("origin", "destination", F.greatest("migrants", F.lit(0.0)).alias("migrants"))
    cells = materialize(pairs.join(known, ["origin", "destination"], "left").fillna(0.0, ["migrants"]), "balance-cells")
    leaving = cells.groupBy("origin").agg(F.sum("migrants").alias("leaving"))
    jobs = states.join(openings, "state", "left").select(
        F.col("state").alias("destination"), (F.coalesce("job_openings", F.lit(0)) + 1).cast("double").alias("jobs"))
    # One-row totals.
    per_job = cells.agg(F.sum("migrants").alias("people")).crossJoin(jobs.agg(F.sum("jobs").alias("all_jobs")))
    arriving = jobs.crossJoin(F.broadcast(per_job)).select(
        "destination", (F.col("jobs") * F.col("people") / F.col("all_jobs")).alias("arriving"))
    cells = materialize(cells.join(leaving, "origin").join(arriving, "destination"), "balance-margins")

    weight = F.col("migrants") + 1

    def origin_factors(columns: DataFrame) -> DataFrame:
        return (cells.join(columns.select("destination", "b"), "destination").groupBy("origin")
                .agg(F.coalesce(F.try_divide(F.first("leaving"), F.sum(weight * F.col("b"))), F.lit(0.0)).alias("a")))

    factors = jobs.select("destination", F.lit(1.0).alias("b"))
    for _ in range(0, max_steps, check_every):
        before = factors.withColumnRenamed("b", "old")
        for _ in range(check_every):
            factors = (cells.join(origin_factors(factors), "origin").groupBy("destination")
                       .agg(F.coalesce(F.try_divide(F.first("arriving"), F.sum(weight * F.col("a"))), F.lit(0.0)).alias("b")))
        # The plan is cut here, and the stored factors survive the loss of an executor.
        factors = materialize(factors, "balance-factors")
        change = (factors.join(before, "destination")
                  .agg(F.max(F.try_divide(F.abs(F.col("b") - F.col("old")), F.greatest("b", "old")))).first()[0])
        if change is None or change <= tol:
            break
    else:
        raise RuntimeError(f"the flows did not settle within {max_steps} steps")
    return (cells.join(factors, "destination").join(origin_factors(factors), "origin")
            .select("origin", "destination", "migrants", (F.col("a") * F.col("b") * weight).alias("balanced")))
