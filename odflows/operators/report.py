"""The run's report: headline figures, and the nested record the dashboard reads.

A report is one document by design, so `nested_report` gathers every route and
every region-category count into one row. Routes are keyed by pairs of regions,
so the lists grow with the square of the region vocabulary, not with the raw
data; for very large key spaces the JSON sink also writes each list on its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflows.functions.clock import as_of_literal, utc_iso_text
from odflows.operators.flows import FLOW_COLUMNS, openings_by_state_category

SUMMARY_FIELDS = ["total_job_openings", "total_migration_routes", "total_migrants", "states_covered"]


def summary_kpis(flows: DataFrame, listings: DataFrame) -> DataFrame:
    """One row: listing rows, route rows, total migrants (truncated) and destinations covered.

    Both sides are single-row global aggregates, so joining them is a product
    of one row with one row.
    """
    jobs = listings.agg(F.count(F.lit(1)).alias("total_job_openings"))
    routes = flows.agg(
        F.count(F.lit(1)).alias("total_migration_routes"),
        F.coalesce(F.sum("migrants"), F.lit(0.0)).cast("bigint").alias("total_migrants"),
        F.count_distinct("destination").alias("states_covered"))
    return jobs.crossJoin(routes).select(*SUMMARY_FIELDS)


def _ordered_list(df: DataFrame, order: list, fields: list[str], name: str, per: tuple[str, ...] = ()) -> DataFrame:
    """Gather rows into one array (one for each `per`) sorted by `order` (the sort runs inside the array)."""
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    return df.groupBy(*per).agg(F.collect_list(F.struct(key.alias("k"), F.struct(*fields).alias("v"))).alias("items")) \
        .select(*per, F.transform(F.array_sort("items"), lambda x: x["v"]).alias(name))


def _route_order() -> list:
    # Descending migrants: the negated value sorts ascending inside the array.
    return [-F.col("migrants"), F.col("origin"), F.col("destination")]


def _category_order() -> list:
    return [-F.col("count"), F.col("state"), F.col("category")]


def nested_report(flows: DataFrame, listings: DataFrame, category_counts: DataFrame,
                  as_of: datetime | None = None) -> DataFrame:
    """generated_at, summary, routes in rank order, region-category counts in rank order."""
    summary = summary_kpis(flows, listings).select(F.struct(*SUMMARY_FIELDS).alias("summary"))
    routes = _ordered_list(flows, _route_order(), FLOW_COLUMNS, "migration_flows")
    cats = _ordered_list(category_counts, _category_order(), ["state", "category", "count"], "job_openings_by_state")
    stamp = utc_iso_text(as_of_literal(as_of))
    empty_flows = F.array().cast(routes.schema["migration_flows"].dataType)
    empty_cats = F.array().cast(cats.schema["job_openings_by_state"].dataType)
    return (summary.crossJoin(routes).crossJoin(cats)
            .select(stamp.alias("generated_at"), "summary",
                    F.coalesce("migration_flows", empty_flows).alias("migration_flows"),
                    F.coalesce("job_openings_by_state", empty_cats).alias("job_openings_by_state")))


def region_reports(regions: DataFrame, flows: DataFrame, listings: DataFrame) -> DataFrame:
    """One report for each `state` of `regions`, which is its `report_id`, in the form of `report_scan`.

    It holds the routes that start or end in the region and the region's own listings, in the order
    of `nested_report`. All reports are built together: each route is sent to its two ends.
    """
    ends = flows.select(*FLOW_COLUMNS, F.explode(F.array_distinct(F.array("origin", "destination"))).alias("report_id"))
    figures = ends.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("total_migration_routes"), F.sum("migrants").cast("bigint").alias("total_migrants"),
        F.count_distinct("destination").alias("states_covered"))
    routes = _ordered_list(ends, _route_order(), FLOW_COLUMNS, "flows", ("report_id",))
    jobs = listings.groupBy(F.col("state").alias("report_id")).agg(F.count(F.lit(1)).alias("total_job_openings"))
    counts = openings_by_state_category(listings).withColumn("report_id", F.col("state"))
    categories = _ordered_list(counts, _category_order(), ["state", "category", "count"], "categories", ("report_id",))
    lists = [F.coalesce(name, F.array().cast(df.schema[name].dataType)).alias(name)
             for df, name in ((routes, "flows"), (categories, "categories"))]
    out = regions.select(F.col("state").alias("report_id")).distinct()
    for part in (figures, routes, jobs, categories):
        out = out.join(part, "report_id", "left")
    return out.fillna(0, SUMMARY_FIELDS).select("report_id", *SUMMARY_FIELDS, *lists)


def state_hotspots(reports: DataFrame) -> DataFrame:
    """Per stored report and region: total openings over its region-category entries."""
    entries = reports.select("report_id", F.posexplode("categories").alias("pos", "c"))
    return (entries.groupBy("report_id", F.col("c.state").alias("state"))
            .agg(F.coalesce(F.sum("c.count"), F.lit(0)).cast("bigint").alias("total_openings"),
                 F.min("pos").cast("int").alias("first_pos")))


def report_route_changes(reports: DataFrame) -> DataFrame:
    """Per report and route: migrants, and the change since the latest earlier report with it."""
    routes = (reports.select("report_id", "generated_at", F.explode("flows").alias("f"))
              .filter(F.col("f.origin").isNotNull() & F.col("f.destination").isNotNull())
              .groupBy("report_id", "generated_at", F.col("f.origin").alias("origin"),
                       F.col("f.destination").alias("destination"))
              .agg(F.sum("f.migrants").alias("migrants")))
    w = Window.partitionBy("origin", "destination").orderBy("generated_at", "report_id")
    return (routes.withColumn("prev_report_id", F.lag("report_id").over(w))
            .withColumn("prev_migrants", F.lag("migrants").over(w))
            .select("report_id", "origin", "destination", "migrants", "prev_report_id", "prev_migrants",
                    (F.col("migrants") - F.col("prev_migrants")).alias("change")))


def route_volume_history(reports: DataFrame) -> DataFrame:
    """Per route, its migrants in every stored report that holds it, in report order, with the first and last report."""
    entries = (reports.select("report_id", "generated_at", F.explode("flows").alias("f"))
               .where("f.origin is not null and f.destination is not null")
               .groupBy("f.origin", "f.destination", "report_id", "generated_at")
               .agg(F.sum("f.migrants").alias("migrants")))
    history = F.transform(F.sort_array(F.collect_list(F.struct("generated_at", "report_id", "migrants"))),
                          lambda x: F.struct(x["report_id"].alias("report_id"), x["generated_at"].alias("generated_at"),
                                             x["migrants"].alias("migrants")))
    first, last = F.element_at("history", 1), F.element_at("history", -1)
    return (entries.groupBy("origin", "destination").agg(history.alias("history"))
            .select("origin", "destination", F.size("history").cast("bigint").alias("reports"),
                    first["report_id"].alias("first_report_id"), first["generated_at"].alias("first_generated_at"),
                    last["report_id"].alias("last_report_id"), last["generated_at"].alias("last_generated_at"), "history"))
