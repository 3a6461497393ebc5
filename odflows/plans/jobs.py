"""Jobs over a folder of landed tables.

Each job takes a SparkSession and the folder that holds the landed tables
(`<folder>/<table>.parquet`) and returns a DataFrame. Jobs that must leave
outputs behind (tables, CSV, JSON, pages) write them below the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflows.functions.clock import as_of_literal, badge_date_text, stamp_text
from odflows.operators import flows as fl
from odflows.operators import listings as ls
from odflows.operators import regions as rg
from odflows.operators import report as rp
from odflows.operators import sketches as sk
from odflows.operators.audit import state_name_audit
from odflows.operators.balance import balance_flows
from odflows.operators.graph import flow_pagerank, labour_catchments, reachable_regions
from odflows.operators.models import category_from_title, gravity_model_fit
from odflows.operators.publish import refresh_stamp, render_data_block, rewrite_badge, upsert_block
from odflows.sources import census as cs
from odflows.sources import job_pages as jp
from odflows.sources.estimates import expand_counts, latest_estimates
from odflows.sources.fallback import choose_migration
from odflows.sources.reports import latest_report, report_audit, report_scan
from odflows.sources.tables import materialize, read_table


def _lines(spark, d):
    return read_table(spark, d, "census_lines", spread=True)


def _pages(spark, d):
    return read_table(spark, d, "job_pages", spread=True)


def _migration(spark, d):
    return cs.load_work_migration(_lines(spark, d))


def _routes(spark, d):
    return fl.route_totals(_migration(spark, d))


def _listings(spark, d):
    return jp.ingest_listings(_pages(spark, d))


def _detailed(spark, d):
    return jp.ingest_listings_detailed(_pages(spark, d))


def _openings(spark, d):
    return fl.openings_by_state(_listings(spark, d))


def _categories(spark, d):
    return fl.openings_by_state_category(_listings(spark, d))


def _flows(spark, d):
    return fl.flow_table(_routes(spark, d), _openings(spark, d))


def _reports(spark, d):
    return report_scan(read_table(spark, d, "report_docs"))


# Census ---------------------------------------------------------------------------------------

def census_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.census_scan(_lines(spark, data_dir))


def census_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.census_file_validation(_lines(spark, data_dir))


def census_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.census_file_drift(_lines(spark, data_dir))


def census_reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.census_reject_lines(_lines(spark, data_dir))


def reason_mix_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.reason_mix_by_destination(_lines(spark, data_dir))


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _routes(spark, data_dir)


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows when the census table exists, else the built-in sample routes."""
    return choose_migration(spark, f"{data_dir.rstrip('/')}/census_lines.parquet",
                            read_table(spark, data_dir, "fallback_routes"))


def net_migration_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.net_migration_by_state(_routes(spark, data_dir))


def route_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.route_reciprocity(_routes(spark, data_dir))


def top_origins_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.top_origins_per_destination(_routes(spark, data_dir))


def origin_outflow_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.origin_outflow_shares(_routes(spark, data_dir))


def flow_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow_pagerank(_routes(spark, data_dir))


def reachable_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reachable_regions(_routes(spark, data_dir))


# Listings -------------------------------------------------------------------------------------

def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return jp.page_cutoff(_pages(spark, data_dir))


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return jp.flatten_listings(_pages(spark, data_dir))


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return jp.page_fetch_health(_pages(spark, data_dir))


def bad_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return jp.bad_page_quarantine(_pages(spark, data_dir))


def crawl_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jp.crawl_stop_report(_pages(spark, data_dir))


def late_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jp.late_page_report(_pages(spark, data_dir))


def openings_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _openings(spark, data_dir)


def openings_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _categories(spark, data_dir)


def rank_state_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.rank_state_categories(_categories(spark, data_dir))


def sector_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.sector_density(_categories(spark, data_dir))


def category_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.category_share_by_state(_categories(spark, data_dir))


def salary_stats_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.salary_stats_by_state_category(_listings(spark, data_dir))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.salary_bands(_listings(spark, data_dir))


def company_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.company_concentration(_listings(spark, data_dir))


def daily_openings_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.daily_openings_by_state(_detailed(spark, data_dir))


def openings_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.openings_rolling_7day(ls.daily_openings_by_state(_detailed(spark, data_dir)))


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.listing_lifecycle(_detailed(spark, data_dir))


def market_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.market_openings(_listings(spark, data_dir), jp.latest_crawls(_pages(spark, data_dir)))


def missing_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.missing_crawls(read_table(spark, data_dir, "provinces"), _pages(spark, data_dir))


def distinct_listings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.distinct_listings_approx(_listings(spark, data_dir))


def salary_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.salary_quantiles_approx(_listings(spark, data_dir))


def crawl_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.crawl_latency_quantiles(_pages(spark, data_dir))


def route_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.route_volume_history(_reports(spark, data_dir))


def category_from_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["fetch_id", "pos", "listing_id", "state", "title", "company", "category"]
    # Training and prediction read the listings several times.
    return category_from_title(materialize(_listings(spark, data_dir).select(*columns), "category-listings"))


# Estimates ------------------------------------------------------------------------------------

def latest_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_estimates(read_table(spark, data_dir, "opening_estimates"))


def expand_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_counts(read_table(spark, data_dir, "opening_estimates"))


def estimate_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_estimates(read_table(spark, data_dir, "opening_estimates"))
    return ls.estimate_vs_observed(latest, ls.daily_openings_by_state(_detailed(spark, data_dir)))


# Flows ----------------------------------------------------------------------------------------

def flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flows(spark, data_dir)


def rank_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.rank_routes(_flows(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.top_routes(_flows(spark, data_dir))


def routes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.routes_by_volume(_flows(spark, data_dir))


def top_region_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.top_region_matrix(_flows(spark, data_dir))


def destination_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.destination_pressure(_routes(spark, data_dir), _openings(spark, data_dir))


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.zone_rollup(read_table(spark, data_dir, "provinces"), _openings(spark, data_dir),
                          _routes(spark, data_dir))


def state_name_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_name_audit(_migration(spark, data_dir), _listings(spark, data_dir),
                            read_table(spark, data_dir, "opening_estimates"),
                            read_table(spark, data_dir, "provinces"))


def route_pressure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.route_pressure_quantiles_approx(_flows(spark, data_dir))


def labour_catchments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labour_catchments(_routes(spark, data_dir))


def balance_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_flows(read_table(spark, data_dir, "provinces"), _routes(spark, data_dir), _openings(spark, data_dir))


def gravity_model_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gravity_model_fit(_flows(spark, data_dir))


def _flows_and_listings(spark, d):
    """Flows, and the listings' columns that a report counts, which are stored as several counts read them."""
    listings = materialize(_listings(spark, d).select("state", "title", "category"), "report-listings")
    return fl.flow_table(_routes(spark, d), fl.openings_by_state(listings)), listings


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, listings = _flows_and_listings(spark, data_dir)
    return rp.summary_kpis(flows, listings)


def nested_report(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    flows, listings = _flows_and_listings(spark, data_dir)
    return rp.nested_report(flows, listings, fl.openings_by_state_category(listings), as_of)


# Stored reports and publishing ----------------------------------------------------------------

def report_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports(spark, data_dir)


def report_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_audit(read_table(spark, data_dir, "report_docs"))


def state_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.state_hotspots(_reports(spark, data_dir))


def report_route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.report_route_changes(_reports(spark, data_dir))


def refresh_stamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    instants = _pages(spark, data_dir).select(F.col("requested_at").alias("as_of")).distinct()
    return refresh_stamp(instants)


def render_data_block_job(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    return render_data_block(_reports(spark, data_dir), as_of)


def _published_block(spark, data_dir, as_of):
    block = render_data_block(latest_report(_reports(spark, data_dir)), as_of)
    return block.select("block")


def upsert_block_job(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    pages = read_table(spark, data_dir, "dashboard_pages")
    # The block is one row (one report), joined to every page.
    with_block = pages.crossJoin(F.broadcast(_published_block(spark, data_dir, as_of)))
    return upsert_block(with_block, F.col("block"))


def rewrite_badge_job(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    pages = read_table(spark, data_dir, "dashboard_pages")
    return rewrite_badge(pages, badge_date_text(as_of_literal(as_of))).select("page_id", "html", "replaced")


def publish_pages(pages: DataFrame, reports: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Latest report's block into every page, then the badge; with the stamp as last_updated."""
    block = render_data_block(latest_report(reports), as_of).select("block")
    # The block is a single row: a report is one document.
    placed = upsert_block(pages.crossJoin(F.broadcast(block)), F.col("block"))
    badge = badge_date_text(as_of_literal(as_of))
    return (rewrite_badge(placed, badge)
            .select("page_id", "url", "html", "action", stamp_text(as_of_literal(as_of)).alias("last_updated")))
