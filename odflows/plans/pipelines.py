"""Jobs that write their outputs: tables, quarantines, CSV, the report JSON and pages.

Every writer replaces its target whole (`mode("overwrite")` into a folder that
only this job writes), and every job returns what it wrote, read back, so a
caller sees exactly the stored result. The functions named after a query take
a session and a folder of landed tables and write below the shared folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.functions.clock import as_of_literal, local_date, stamp_text
from odflows.operators import flows as fl
from odflows.operators import listings as ls
from odflows.operators.publish import publish_region_pages as region_pages
from odflows.operators.report import region_reports
from odflows.operators.salaries import salary_estimates as estimate_salaries
from odflows.plans.jobs import nested_report, publish_pages
from odflows.sources import census as cs
from odflows.sources import job_pages as jp
from odflows.sources import sinks
from odflows.sources.reports import report_quarantine, report_scan
from odflows.sources.tables import fresh_dir, materialize, read_table, table_path

LISTING_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("crawl_id", T.LongType()), T.StructField("state", T.StringType()),
    T.StructField("listing_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("salary_min", T.DoubleType()),
    T.StructField("salary_max", T.DoubleType()), T.StructField("created", T.StringType()),
    T.StructField("url", T.StringType()),
])
LISTING_TEXT = ["state", "listing_id", "title", "company", "location", "category", "created", "url"]

FLOW_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()), T.StructField("destination", T.StringType()),
    T.StructField("migrants", T.DoubleType()), T.StructField("dest_job_openings", T.LongType()),
    T.StructField("origin_job_openings", T.LongType()), T.StructField("migration_pressure", T.DoubleType()),
    T.StructField("volume_category", T.StringType()),
])


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/"), *[p.strip("/") for p in parts[1:]]])


# Writers over DataFrames -----------------------------------------------------------------------

def write_migration(lines: DataFrame, out_dir: str, reasons: list[str] | None = None) -> DataFrame:
    """Load the census: quarantine rejected lines, write the migration table, return it."""
    spark = lines.sparkSession
    # Lines are parsed once, into a folder of their own, and both tables are taken from there.
    parsed = _join(fresh_dir(spark, "census-parsed"), "lines")
    cs.store_lines(cs.parse_lines(lines), parsed, reasons)
    cs.stored_rejects(spark, parsed).write.mode("overwrite").parquet(_join(out_dir, "quarantine", "census_lines"))
    cs.stored_migration(spark, parsed).write.mode("overwrite").parquet(_join(out_dir, "migration"))
    return spark.read.parquet(_join(out_dir, "migration"))


def write_listings(job_pages: DataFrame, out_dir: str, max_pages: int = jp.DEFAULT_MAX_PAGES,
                   csv: bool = True) -> DataFrame:
    """Ingest listings: quarantine bad pages, write the listings table and its CSV, return it."""
    spark = job_pages.sparkSession
    parsed = jp.parse_pages(job_pages, _join(fresh_dir(spark, "pages-parsed"), "pages"))
    jp.bad_pages(jp.parsed_verdicts(parsed, max_pages)).write.mode("overwrite") \
        .parquet(_join(out_dir, "quarantine", "job_pages"))
    jp.parsed_listings(parsed, max_pages).write.mode("overwrite").parquet(_join(out_dir, "listings"))
    stored = spark.read.parquet(_join(out_dir, "listings"))
    if csv:
        sinks.write_csv(stored.select(*jp.LISTING_COLUMNS), _join(out_dir, "listings_csv"))
    return stored


def write_flows(routes: DataFrame, openings: DataFrame, out_dir: str) -> DataFrame:
    spark = routes.sparkSession
    fl.flow_table(routes, openings).write.mode("overwrite").parquet(_join(out_dir, "flows"))
    return spark.read.parquet(_join(out_dir, "flows"))


def write_flows_csv(flows: DataFrame, path: str) -> DataFrame:
    """Flows as CSV in rank order; returns the files read back with their positions."""
    sinks.write_ranked_csv(fl.rank_routes(flows), path, fl.FLOW_COLUMNS)
    back = sinks.read_ranked_csv(flows.sparkSession, path, FLOW_SCHEMA)
    return back.select("rank", *fl.FLOW_COLUMNS)


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    back = sinks.read_csv(spark, path, LISTING_SCHEMA)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in LISTING_TEXT else F.col(c)
                         for c in jp.LISTING_COLUMNS])


def write_report(report: DataFrame, path: str, sections: bool = False) -> DataFrame:
    """The report as one JSON document (and optionally one dataset per list); read back."""
    sinks.write_json_document(report, _join(path, "report.json"))
    if sections:
        sinks.write_sections(report, _join(path, "sections"), ["migration_flows", "job_openings_by_state"])
    return sinks.read_json_document(report.sparkSession, _join(path, "report.json"), report.schema)


def write_report_lists(flows: DataFrame, listings: DataFrame, path: str) -> None:
    """The report's two lists as tables in rank order (`pos` from 0), written in parallel from the ranked rows."""
    lists = {"migration_flows": fl.rank_routes(flows),
             "job_openings_by_state": fl.rank_state_categories(fl.openings_by_state_category(listings))}
    for name, ranked in lists.items():
        (ranked.select((F.col("rank") - 1).cast("int").alias("pos"), *[c for c in ranked.columns if c != "rank"])
         .write.mode("overwrite").parquet(_join(path, name)))


def write_published_pages(published: DataFrame, out_dir: str, input_path: str | None = None) -> DataFrame:
    """Persist pages with their stamp to a new location, plus the stamp text; read back."""
    spark = published.sparkSession
    target = _join(out_dir, "pages")
    sinks.write_pages(published.select("page_id", "url", "html", "last_updated"), target, [input_path or ""])
    published.select(F.col("last_updated").alias("value")).distinct().coalesce(1) \
        .write.mode("overwrite").text(_join(out_dir, "last_updated"))
    return spark.read.parquet(target)


# Jobs over a folder of landed tables -------------------------------------------------------------

def load_work_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_migration(read_table(spark, data_dir, "census_lines", spread=True), fresh_dir(spark, "census-load"))


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = write_listings(read_table(spark, data_dir, "job_pages", spread=True), fresh_dir(spark, "listings-ingest"))
    return stored.select(*jp.LISTING_COLUMNS)


def flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "flow-table")
    migration = write_migration(read_table(spark, data_dir, "census_lines", spread=True), out)
    listings = write_listings(read_table(spark, data_dir, "job_pages", spread=True), out, csv=False)
    return write_flows(fl.route_totals(migration), fl.openings_by_state(listings), out)


def write_daily_flows(daily: DataFrame, path: str) -> DataFrame:
    """Store flow tables by day; days that are written again are replaced, others stay."""
    (daily.repartition("day").write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    return daily.sparkSession.read.schema(daily.schema).parquet(path).select(daily.columns)


def flow_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flow table of every day on which pages were requested."""
    pages = read_table(spark, data_dir, "job_pages", spread=True)
    days = pages.select(local_date(F.col("requested_at")).alias("day")).dropna()
    routes = fl.route_totals(cs.load_work_migration(read_table(spark, data_dir, "census_lines", spread=True)))
    daily = fl.daily_flow_tables(routes, ls.daily_openings_by_state(jp.ingest_listings_detailed(pages)), days)
    return write_daily_flows(daily, _join(fresh_dir(spark, "daily-flows"), "flows"))


def flows_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    routes = fl.route_totals(cs.load_work_migration(read_table(spark, data_dir, "census_lines", spread=True)))
    openings = fl.openings_by_state(jp.ingest_listings(read_table(spark, data_dir, "job_pages", spread=True)))
    return write_flows_csv(fl.flow_table(routes, openings), _join(fresh_dir(spark, "flows-csv"), "flows"))


def listings_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _join(fresh_dir(spark, "listings-csv"), "listings")
    sinks.write_csv(jp.ingest_listings(read_table(spark, data_dir, "job_pages", spread=True)), path)
    return read_listings_csv(spark, path)


def report_json_sink(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    return write_report(nested_report(spark, data_dir, as_of), fresh_dir(spark, "report-json"))


def publish(spark: SparkSession, report_docs: DataFrame, pages: DataFrame, out_dir: str,
            as_of: datetime | None = None, input_path: str | None = None) -> DataFrame:
    """Publishing job: quarantine unparsable reports, place the latest report in every page."""
    report_quarantine(report_docs).write.mode("overwrite").parquet(_join(out_dir, "quarantine", "report_docs"))
    reports = report_scan(report_docs)
    if reports.limit(1).count() == 0:
        raise ValueError("no parsable report to publish")
    published = publish_pages(pages, reports, as_of)
    stored = write_published_pages(published, out_dir, input_path)
    return stored.join(published.select("page_id", "action"), "page_id") \
        .select("page_id", "url", "html", "action", "last_updated")


def publish_dashboard(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    return publish(spark, read_table(spark, data_dir, "report_docs"), read_table(spark, data_dir, "dashboard_pages"),
                   fresh_dir(spark, "publish"), as_of, table_path(data_dir, "dashboard_pages"))


def publish_region_pages(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Give every region's pages the region's own routes and openings; store the pages and the stamp."""
    out = fresh_dir(spark, "region-pages")
    migration = cs.load_work_migration(read_table(spark, data_dir, "census_lines", spread=True))
    # Both the flow table and the reports count listings.
    listings = materialize(jp.ingest_listings(read_table(spark, data_dir, "job_pages", spread=True))
                           .select("state", "title", "category"), "report-listings")
    flows = fl.flow_table(fl.route_totals(migration), fl.openings_by_state(listings))
    # The regions' reports are read for their blocks, their counts and the pages that have none.
    reports = materialize(region_reports(read_table(spark, data_dir, "provinces"), flows, listings), "region-reports")
    published = region_pages(read_table(spark, data_dir, "dashboard_pages"), reports, as_of)
    sinks.write_pages(published, _join(out, "pages"), [table_path(data_dir, "dashboard_pages")])
    spark.range(1).select(stamp_text(as_of_literal(as_of)).alias("value")).coalesce(1) \
        .write.mode("overwrite").text(_join(out, "last_updated"))
    return spark.read.parquet(_join(out, "pages"))


def pages_sink(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    reports = report_scan(read_table(spark, data_dir, "report_docs"))
    if reports.isEmpty():
        raise ValueError("no parsable report to publish")
    published = publish_pages(read_table(spark, data_dir, "dashboard_pages"), reports, as_of)
    return write_published_pages(published, fresh_dir(spark, "pages"), table_path(data_dir, "dashboard_pages"))


def listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the listings month by month (by page arrival) into a current-listings table.

    Each merge writes a new version of the table below the shared folder and
    reads it back, so the lineage stays one merge deep.
    """
    out = fresh_dir(spark, "listings-current")
    detailed = jp.ingest_listings_detailed(read_table(spark, data_dir, "job_pages", spread=True))
    arrivals = read_table(spark, data_dir, "job_pages", spread=True).select(
        "fetch_id", F.date_format(F.col("received_at"), "yyyy-MM").alias("batch")).dropDuplicates(["fetch_id"])
    staged = detailed.join(arrivals, "fetch_id")
    staged.write.mode("overwrite").partitionBy("batch").parquet(_join(out, "staged"))
    staged = spark.read.parquet(_join(out, "staged"))
    batches = [r["batch"] for r in staged.select("batch").distinct().orderBy("batch").collect()]
    current = None
    for i, b in enumerate(batches):
        merged = ls.listings_upsert(current, staged.filter(F.col("batch") == b))
        path = _join(out, "versions", f"v{i:05d}")
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        current = ls.listings_upsert(None, staged.limit(0))
    return ls.current_listings_view(current)


def repost_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.repost_map(listings_upsert(spark, data_dir))


def vacancy_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.vacancy_turnover(listings_upsert(spark, data_dir))


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    current = listings_upsert(spark, data_dir)
    return estimate_salaries(current, ls.repost_map(current))
