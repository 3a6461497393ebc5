"""The daily refresh: every output of one run, at fixed places, replaced as a whole.

A run takes listings from the job service's pages and migration from the census files. Either
source can be missing by itself; then its stand-in takes its place (expanded opening estimates,
built-in sample routes), and the run's record says so. The outputs stand below `<root>/current/`:

    listings, listings_csv, migration, flows, flows_csv, report/report.json, report/sections,
    published/pages, published/last_updated, quarantine/job_pages, quarantine/census_lines, run

`sources.outputs` builds the next set aside and exchanges it when the last step is done, so a
failed run leaves the earlier outputs whole, and nothing of an earlier run remains in them.
Each step is recorded when its write has committed. A run that is started again with the same
`as_of` and inputs before it has finished goes on after its last recorded step.
"""

from __future__ import annotations

import logging
import uuid
import zlib
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from odflows.functions.clock import as_of_literal, stamp_text
from odflows.operators import flows as fl
from odflows.operators import report as rp
from odflows.plans import pipelines as pl
from odflows.plans.jobs import publish_pages
from odflows.sources import census as cs
from odflows.sources import job_pages as jp
from odflows.sources import sinks
from odflows.sources.estimates import expand_counts
from odflows.sources.fallback import tag_fallback
from odflows.sources.fetch import LANDED_SCHEMA, land_crawls, landed_pages
from odflows.sources.outputs import OutputSet
from odflows.sources.tables import fresh_dir, read_table, table_path

log = logging.getLogger(__name__)

STEPS = ["landing", "listings", "migration", "flows", "flows_csv", "report", "pages"]
LINES_SCHEMA = "line_id bigint, source_file string, line_no int, line string"
PAGES_SCHEMA = "page_id bigint, url string, html string, modified_at timestamp"


def inputs_id(*inputs: DataFrame | None) -> str:
    """A short digest of the inputs' rows in any order; a missing input differs from an empty one."""
    parts = []
    for df in inputs:
        row = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() if df is not None else ("-", "-")
        parts.append(f"{row[0]}:{row[1]}")
    return f"{zlib.crc32('|'.join(parts).encode()):08x}"


def as_scanned_report(report: DataFrame, report_id: int = 0) -> DataFrame:
    """A fresh nested report in the shape of a stored report that has been read back."""
    return report.select(F.lit(report_id).cast("bigint").alias("report_id"), "generated_at",
                         *[F.col(f"summary.{f}").alias(f) for f in rp.SUMMARY_FIELDS],
                         F.col("migration_flows").alias("flows"),
                         F.col("job_openings_by_state").alias("categories"))


class _Run:
    """The steps of one run, whose outputs are built in the next set.

    The folder may still hold an earlier set, even one of the same inputs and `as_of`, so every
    record names the attempt that wrote it. An attempt goes on until its set is complete.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str, until: str | None):
        self.spark, self.id, self.until = spark, run_id, until
        self.outputs = OutputSet(spark, root)
        last = self._recorded("attempt")
        if last is not None and last["run_id"] == run_id and self._recorded("run", last["attempt"]) is None:
            self.attempt = last["attempt"]
        else:
            self.attempt = uuid.uuid4().hex
            spark.createDataFrame([], LANDED_SCHEMA).write.mode("overwrite").parquet(self.path("landed_pages"))
            self.record("attempt")

    def path(self, name: str) -> str:
        return f"{self.outputs.next}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _recorded(self, name: str, attempt: str | None = None) -> Row | None:
        try:
            row = self.read(name).first()
        except AnalysisException:
            return None
        return row if row is not None and attempt in (None, row["attempt"]) else None

    def step(self, name: str, work: Callable[[], object]) -> bool:
        """Run one step unless it is done; False once the requested last step has passed."""
        if self.until is not None and STEPS.index(name) > STEPS.index(self.until):
            return False
        if self._recorded(f"steps/{name}", self.attempt) is not None:
            log.info("step %s already complete, reused", name)
        else:
            work()
            self.record(f"steps/{name}")
        return True

    def record(self, name: str, **fields) -> None:
        values = {"run_id": self.id, "attempt": self.attempt, **fields}
        self.spark.range(1).coalesce(1).select(*(F.lit(v).alias(k) for k, v in values.items())) \
            .write.mode("overwrite").parquet(self.path(name))


def _stand_in_listings(run: _Run, estimates: DataFrame, seed: int, as_of: datetime) -> None:
    """Listings from estimates. There are no pages to quarantine, and stand-in listings are not written as CSV."""
    none = run.spark.createDataFrame([], LANDED_SCHEMA)
    jp.bad_page_quarantine(none).write.mode("overwrite").parquet(run.path("quarantine/job_pages"))
    sinks.write_csv(jp.ingest_listings(none), run.path("listings_csv"))
    expand_counts(estimates, seed=seed, as_of=as_of).write.mode("overwrite").parquet(run.path("listings"))


def _stand_in_migration(run: _Run, fallback_routes: DataFrame) -> None:
    cs.census_reject_lines(run.spark.createDataFrame([], LINES_SCHEMA)).write.mode("overwrite") \
        .parquet(run.path("quarantine/census_lines"))
    tag_fallback(fallback_routes).write.mode("overwrite").parquet(run.path("migration"))


def _report_schema(spark: SparkSession):
    empty = spark.createDataFrame([], pl.FLOW_SCHEMA)
    listings = spark.createDataFrame([], "state string, title string, category string")
    return rp.nested_report(empty, listings, fl.openings_by_state_category(listings)).schema


def _report(run: _Run, as_of: datetime) -> None:
    listings = run.read("listings")
    report = rp.nested_report(run.read("flows"), listings, fl.openings_by_state_category(listings), as_of)
    pl.write_report(report, run.path("report"))
    pl.write_report_lists(run.read("flows"), listings, run.path("report/sections"))


def _publish(run: _Run, dashboard_pages: DataFrame | None, as_of: datetime, pages_input: str | None) -> None:
    pages = run.spark.createDataFrame([], PAGES_SCHEMA) if dashboard_pages is None else dashboard_pages
    report = sinks.read_json_document(run.spark, run.path("report/report.json"), _report_schema(run.spark))
    published = publish_pages(pages, as_scanned_report(report), as_of).select("page_id", "url", "html", "last_updated")
    sinks.write_pages(published, run.path("published/pages"), [pages_input or ""])
    run.spark.range(1).select(stamp_text(as_of_literal(as_of)).alias("value")).coalesce(1) \
        .write.mode("overwrite").text(run.path("published/last_updated"))


def refresh(spark: SparkSession, root: str, job_pages: DataFrame | None, census_lines: DataFrame | None,
            dashboard_pages: DataFrame | None, estimates: DataFrame | None = None, fallback_routes: DataFrame | None = None,
            as_of: datetime | None = None, seed: int = 42, pages_input: str | None = None, until: str | None = None,
            crawls: DataFrame | None = None, fetch: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Build and publish every output; returns the flows in rank order, read from the flow CSV.

    `job_pages` and `census_lines` are None if the source is missing: `estimates` or
    `fallback_routes` then take its place. A source that exists without rows stays as it is. With
    `crawls` and `fetch` the run lands the service's pages itself. `as_of` defaults to the present.
    With `until`, the run stops after that step, and nothing is published.
    """
    when = as_of or datetime.now(timezone.utc)
    live = job_pages is not None or crawls is not None
    inputs = inputs_id(job_pages, census_lines, dashboard_pages, None if live else estimates,
                       fallback_routes if census_lines is None else None,
                       None if crawls is None else crawls.select("crawl_id", "state"))
    run = _Run(spark, root, f"{when.astimezone(timezone.utc):%Y%m%dT%H%M%S%fZ}-{seed}-{inputs}", until)

    def landing() -> None:
        if crawls is not None:
            land_crawls(crawls, fetch, run.path("landed_pages"))

    def listings() -> None:
        if live:
            pl.write_listings(landed_pages(spark, run.path("landed_pages")) if crawls is not None else job_pages, run.path(""))
        else:
            _stand_in_listings(run, estimates, seed, when)

    def migration() -> None:
        if census_lines is not None:
            pl.write_migration(census_lines, run.path(""))
        else:
            _stand_in_migration(run, fallback_routes)

    finished = (
        run.step("landing", landing)
        and run.step("listings", listings)
        and run.step("migration", migration)
        and run.step("flows", lambda: pl.write_flows(fl.route_totals(run.read("migration")),
                                                     fl.openings_by_state(run.read("listings")), run.path("")))
        and run.step("flows_csv", lambda: pl.write_flows_csv(run.read("flows"), run.path("flows_csv")))
        and run.step("report", lambda: _report(run, when))
        and run.step("pages", lambda: _publish(run, dashboard_pages, when, pages_input)))
    if not finished:
        return spark.createDataFrame([], pl.FLOW_SCHEMA).select(F.lit(0).cast("bigint").alias("rank"), *fl.FLOW_COLUMNS)
    run.record("run", as_of=as_of_literal(when), finished_at=F.current_timestamp(),
               listings_source="job service" if live else "opening estimates",
               migration_source="census" if census_lines is not None else "sample routes")
    run.outputs.exchange()
    return sinks.read_ranked_csv(spark, f"{run.outputs.current}/flows_csv", pl.FLOW_SCHEMA).select("rank", *fl.FLOW_COLUMNS)


def live_refresh(spark: SparkSession, job_pages: DataFrame, census_lines: DataFrame, dashboard_pages: DataFrame,
                 root: str, as_of: datetime | None = None, pages_input: str | None = None,
                 until: str | None = None) -> DataFrame:
    """Refresh from pages that have landed already."""
    return refresh(spark, root, job_pages, census_lines, dashboard_pages, as_of=as_of, pages_input=pages_input, until=until)


def fetch_and_refresh(spark: SparkSession, crawls: DataFrame, fetch: Callable[[DataFrame], DataFrame], census_lines: DataFrame,
                      dashboard_pages: DataFrame, root: str, as_of: datetime | None = None) -> DataFrame:
    """Request and land the pages of every crawl (crawl_id, state), then refresh from them.

    A finished run is never reused: the next one asks the service again, also for the same `as_of`.
    """
    return refresh(spark, root, None, census_lines, dashboard_pages, as_of=as_of, crawls=crawls, fetch=fetch)


def offline_refresh(spark: SparkSession, estimates: DataFrame, fallback_routes: DataFrame, root: str,
                    as_of: datetime | None = None, seed: int = 42) -> DataFrame:
    """Refresh with stand-ins for both sources, without pages to publish."""
    return refresh(spark, root, None, None, None, estimates, fallback_routes, as_of, seed)


def current_run(spark: SparkSession, root: str) -> DataFrame:
    """The record of the run whose outputs are current: run_id, as_of, finished_at and the sources used."""
    return spark.read.parquet(f"{OutputSet(spark, root).current}/run")


# Jobs over a folder of landed tables -------------------------------------------------------------

def _live_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, "job_pages", spread=True), read_table(spark, data_dir, "census_lines", spread=True),
            read_table(spark, data_dir, "dashboard_pages")]


def live_refresh_job(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    return live_refresh(spark, *_live_tables(spark, data_dir), fresh_dir(spark, "refresh"), as_of,
                        table_path(data_dir, "dashboard_pages"))


def offline_refresh_job(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    return offline_refresh(spark, read_table(spark, data_dir, "opening_estimates"),
                           read_table(spark, data_dir, "fallback_routes"), fresh_dir(spark, "offline"), as_of)


def resume_refresh_job(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """A refresh stopped after its flow table, then restarted; ends as an uninterrupted run."""
    args = (spark, *_live_tables(spark, data_dir), fresh_dir(spark, "resume"), as_of or datetime.now(timezone.utc),
            table_path(data_dir, "dashboard_pages"))
    live_refresh(*args, until="flows")
    return live_refresh(*args)


def refresh_one_source_missing(spark: SparkSession, data_dir: str, as_of: datetime | None = None, seed: int = 42) -> DataFrame:
    """Two refreshes, one without the census and one without the job service; `missing` says which."""
    pages, lines, dashboard = _live_tables(spark, data_dir)
    stand_ins = (read_table(spark, data_dir, "opening_estimates"), read_table(spark, data_dir, "fallback_routes"))
    census, service = (
        refresh(spark, fresh_dir(spark, f"without-{missing}"), *sources, dashboard, *stand_ins, as_of, seed,
                table_path(data_dir, "dashboard_pages")).select(F.lit(missing).alias("missing"), "*")
        for missing, sources in (("census", (pages, None)), ("service", (None, lines))))
    return census.unionByName(service)
