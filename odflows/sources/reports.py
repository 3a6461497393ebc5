"""Stored flow reports: one JSON document per row, read leniently.

Documents are parsed to VARIANT so an absent section or member can be told
apart from an explicit null, and defaults apply only to absent parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflows.functions.flowmath import volume_tier
from odflows.functions.jsontext import json_object

FLOW_STRUCT = ("struct<origin: string, destination: string, migrants: double, dest_job_openings: bigint, "
               "origin_job_openings: bigint, migration_pressure: double, volume_category: string>")
CATEGORY_STRUCT = "struct<state: string, category: string, count: bigint>"


def _parsed_docs(report_docs: DataFrame) -> DataFrame:
    return report_docs.withColumn("v", json_object(F.col("doc")))


def report_quarantine(report_docs: DataFrame) -> DataFrame:
    """Stored documents that are not parsable JSON objects."""
    return (_parsed_docs(report_docs).filter(F.col("v").isNull())
            .select("report_id", "generated_at", F.lit("unparsable").alias("reason")))


def _summary(field: str):
    member = f"try_variant_get(v, '$.summary.{field}', 'variant')"
    return F.expr(f"CASE WHEN {member} IS NULL THEN CAST(0 AS BIGINT) "
                  f"ELSE try_variant_get(v, '$.summary.{field}', 'bigint') END").alias(field)


def report_scan(report_docs: DataFrame) -> DataFrame:
    """Summary fields and the ordered route and region-category lists of each parsable report."""
    flows = F.expr(
        "transform(coalesce(try_variant_get(v, '$.migration_flows', 'array<variant>'), array()), x -> named_struct("
        "'origin', try_variant_get(x, '$.origin', 'string'),"
        "'destination', try_variant_get(x, '$.destination', 'string'),"
        "'migrants', try_variant_get(x, '$.migrants', 'double'),"
        "'dest_job_openings', try_variant_get(x, '$.dest_job_openings', 'bigint'),"
        "'origin_job_openings', try_variant_get(x, '$.origin_job_openings', 'bigint'),"
        "'migration_pressure', try_variant_get(x, '$.migration_pressure', 'double'),"
        "'volume_category', try_variant_get(x, '$.volume_category', 'string')))")
    cats = F.expr(
        "transform(coalesce(try_variant_get(v, '$.job_openings_by_state', 'array<variant>'), array()), x -> "
        "named_struct("
        "'state', CASE WHEN try_variant_get(x, '$.state', 'variant') IS NULL THEN '' "
        "ELSE try_variant_get(x, '$.state', 'string') END,"
        "'category', try_variant_get(x, '$.category', 'string'),"
        "'count', CASE WHEN try_variant_get(x, '$.count', 'variant') IS NULL THEN CAST(0 AS BIGINT) "
        "ELSE try_variant_get(x, '$.count', 'bigint') END))")
    return (_parsed_docs(report_docs).filter(F.col("v").isNotNull())
            .select("report_id", "generated_at",
                    *[_summary(f) for f in ("total_job_openings", "total_migration_routes",
                                            "total_migrants", "states_covered")],
                    flows.cast(f"array<{FLOW_STRUCT}>").alias("flows"),
                    cats.cast(f"array<{CATEGORY_STRUCT}>").alias("categories")))


def latest_report(reports: DataFrame) -> DataFrame:
    """The parsable report with the greatest generated_at text, ties by greatest report_id."""
    best = reports.agg(F.max(F.struct("generated_at", "report_id")).alias("b"))
    return reports.join(best.select(F.col("b.report_id").alias("report_id")), "report_id", "left_semi")


def report_audit(report_docs: DataFrame) -> DataFrame:
    """Problems of stored reports: one row per report and problem, none for sound reports.

    A report may be unparsable, lack a section, disagree with its own summary, or hold
    routes that are repeated, out of order, or have a wrong pressure or volume tier;
    `entries` counts the routes concerned. Absent numbers count as 0, absent texts as ''.
    """
    numbers = ["migrants", "dest_job_openings", "migration_pressure"]
    entry = ", ".join([*(f"'{n}', coalesce(try_variant_get(x, '$.{n}', 'double'), 0D)" for n in numbers),
                       *(f"'{n}', coalesce(try_variant_get(x, '$.{n}', 'string'), '')"
                         for n in ("origin", "destination", "volume_category"))])
    parts = _parsed_docs(report_docs).select(
        "report_id", F.col("v").isNull().alias("unparsable"),
        F.expr("try_variant_get(v, '$.summary', 'map<string,variant>')").alias("summary"),
        F.expr("try_variant_get(v, '$.job_openings_by_state', 'array<variant>')").isNull().alias("no_openings"),
        F.expr("transform(try_variant_get(v, '$.migration_flows', 'array<variant>'), "
               f"x -> named_struct({entry}))").alias("flows"),
        *[F.expr(f"coalesce(try_variant_get(v, '$.summary.{n}', 'double'), 0D)").alias(n)
          for n in ("total_migration_routes", "total_migrants", "states_covered")])
    flows = F.col("flows")
    both = F.col("summary").isNotNull() & flows.isNotNull()
    migrants = F.aggregate(flows, F.lit(0.0), lambda total, x: total + x["migrants"])

    def concerned(wrong):
        return F.size(F.filter(flows, wrong))

    def pressure_off(x):
        expected = F.try_divide(x["migrants"], x["dest_job_openings"] + 1)
        return F.coalesce(F.abs(x["migration_pressure"] - expected) > 0.006, F.lit(True))

    whole = {
        "unparsable": F.col("unparsable"),
        "no_summary": ~F.col("unparsable") & F.col("summary").isNull(),
        "no_flows": ~F.col("unparsable") & flows.isNull(),
        "no_openings": ~F.col("unparsable") & F.col("no_openings"),
        "routes": both & (F.col("total_migration_routes") != F.size(flows)),
        "migrants": both & (F.col("total_migrants") != migrants.cast("bigint")),
        "states": both & (F.col("states_covered") != F.size(F.array_distinct(flows["destination"]))),
    }
    entries = {
        "repeated_route": F.size(flows) - F.size(F.array_distinct(
            F.transform(flows, lambda x: F.struct(x["origin"], x["destination"])))),
        "order": concerned(lambda x, i: x["migrants"] > F.get(flows, i - 1)["migrants"]),
        "pressure": concerned(pressure_off),
        "tier": concerned(lambda x: x["volume_category"] != volume_tier(x["migrants"])),
    }
    count = F.lit(None).cast("bigint")
    found = [F.when(is_so, F.struct(F.lit(name).alias("problem"), count.alias("entries")))
             for name, is_so in whole.items()]
    found += [F.when(flows.isNotNull() & (n > 0), F.struct(F.lit(name).alias("problem"), n.cast("bigint").alias("entries")))
              for name, n in entries.items()]
    return (parts.select("report_id", F.explode(F.array_compact(F.array(*found))).alias("found"))
            .select("report_id", "found.problem", "found.entries"))
