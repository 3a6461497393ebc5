"""The listings table kept current while job pages stream in.

A crawl is the unit of the paging rule, so each micro-batch recomputes the
listings of the crawls it touched from all their pages landed so far. A late
bad page therefore cuts the later pages of its crawl, a late good page adds
listings, and redelivered copies count once. No watermark drops data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.operators.flows import openings_by_state
from odflows.sources import job_pages as jp
from odflows.sources.tables import fresh_dir
from odflows.streaming import deliveries as dv

PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("crawl_id", T.LongType()),
    T.StructField("state", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
])
LISTING_SCHEMA = ("fetch_id bigint, pos int, crawl_id bigint, state string, listing_id string, title string, "
                  "company string, location string, category string, salary_min double, salary_max double, "
                  "created string, url string")


def crawl_listings(pages: DataFrame, max_pages: int = jp.DEFAULT_MAX_PAGES) -> DataFrame:
    """The listings of some crawls. Pages are parsed into a stored table first, so that only their verdicts are shuffled."""
    parsed = jp.parse_pages(pages, f"{fresh_dir(pages.sparkSession, 'crawl-pages')}/pages")
    return jp.parsed_listings(parsed, max_pages).select(*jp.LISTING_COLUMNS)


def listings_stream_ingest(spark: SparkSession, deliveries_dir: str, state_dir: str, table_path: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Process the page deliveries present now and write the current listings table; return it."""
    dv.run_stream(spark, deliveries_dir, PAGE_SCHEMA, state_dir, "crawl_id", crawl_listings, files_per_batch)
    dv.current(spark, state_dir, "crawl_id", LISTING_SCHEMA).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def streaming_openings_by_state(spark: SparkSession, deliveries_dir: str, state_dir: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Openings per region over the stream-maintained listings."""
    dv.run_stream(spark, deliveries_dir, PAGE_SCHEMA, state_dir, "crawl_id", crawl_listings, files_per_batch)
    return openings_by_state(dv.current(spark, state_dir, "crawl_id", LISTING_SCHEMA))


def incremental_listing_ingest(spark: SparkSession, job_pages: DataFrame, state_dir: str, table_path: str,
                               batch_column: str = "received_at", batch_format: str = "yyyy-MM",
                               max_batches: int | None = None) -> DataFrame:
    """Ingest pages in arrival batches (by month of `received_at`), committing after each batch.

    Progress is a log of committed batches. A restarted run takes the pages that no
    committed batch has landed, so pages that arrive later for an old month are
    ingested too. After every committed batch the listings table equals a full rebuild
    over all pages received so far. With `max_batches`, the run stops early.
    """
    base = state_dir.rstrip("/")
    log = dv.read_or_none(spark, f"{base}/commits")
    commits = [] if log is None else log.select("n", "label").collect()
    committed, known = sorted({r["n"] for r in commits}), {r["label"] for r in commits}
    dated = job_pages.withColumn("_batch", F.date_format(F.col(batch_column), batch_format))
    waiting = dated
    if committed:
        landed = spark.read.parquet(*[f"{base}/landed/batch={n}" for n in committed])
        waiting = dated.join(landed.select("fetch_id").distinct(), "fetch_id", "left_anti").select(dated.columns)
    labels = [r["_batch"] for r in waiting.select("_batch").distinct().orderBy("_batch").collect()]
    first = committed[-1] + 1 if committed else 0
    for n, label in enumerate(labels[:max_batches], first):
        # Only an old label has pages that have landed, so the pages of a new one need no comparison.
        batch = (waiting if label in known else dated).filter(F.col("_batch") == label).drop("_batch")
        dv.recompute(spark, batch, n, state_dir, "crawl_id", crawl_listings)
        dv.current(spark, state_dir, "crawl_id", LISTING_SCHEMA).write.mode("overwrite") \
            .parquet(f"{table_path.rstrip('/')}/v{n:06d}")
        spark.createDataFrame([(n, label)], "n int, label string").write.mode("overwrite") \
            .parquet(f"{base}/commits/batch={n}")
    return dv.current(spark, state_dir, "crawl_id", LISTING_SCHEMA)
