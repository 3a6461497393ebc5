"""Fetching job-search pages on executors and landing each response once.

Regions are spread over tasks; within a region pages are requested in order,
1 to `max_pages`, stopping after the first failed or empty page, as the paging
rule would. Every response, good or bad, becomes one landed row. Ids are
hashes of the run tag, region and page, so a retried task lands identical rows.
The transport is injected: anything callable as `transport(state, page)`
returning `(status, body)`, with `(None, None)` for a request that got no
response. `fetch_crawls` can hand it another column than the region's name.
Crawls are landed one by one: after a stop, only those without a landing are requested again.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_SCHEMA = ("fetch_id bigint, crawl_id bigint, state string, page int, status int, body string, "
                 "requested_at timestamp, received_at timestamp")

Transport = Callable[[str, int], tuple]
LANDING_TASKS = 10_000  # at most; with more crawls than tasks, a task lands several at once


class HttpTransport:
    """GET `url_template.format(page=...)` with the region and fixed parameters in the query string.

    Credentials belong in `params`; they are sent but never logged or stored.
    """

    def __init__(self, url_template: str, params: dict, region_param: str = "where", timeout: float = 10.0):
        self.url_template, self.params, self.region_param, self.timeout = url_template, params, region_param, timeout

    def __call__(self, state: str, page: int) -> tuple:
        query = urllib.parse.urlencode({**self.params, self.region_param: state})
        url = f"{self.url_template.format(page=page)}?{query}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def _page_is_last(status, body) -> bool:
    if status is None or not 200 <= status <= 299:
        return True
    try:
        doc = json.loads(body, parse_constant=_no_number)  # NaN and Infinity are not JSON
    except (TypeError, ValueError):
        return True
    results = doc.get("results") if isinstance(doc, dict) else None
    return not isinstance(results, list) or len(results) == 0


def _fetcher(transport: Callable, max_pages: int, asked: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for crawls in batches:
            out = []
            for state, crawl_id, target in zip(crawls["state"], crawls["crawl_id"], crawls[asked]):
                for page in range(1, max_pages + 1):
                    requested = datetime.now(timezone.utc)
                    status, body = transport(target, page)
                    received = datetime.now(timezone.utc)
                    out.append({"crawl_id": int(crawl_id), "state": state, "page": page, "status": status,
                                "body": body, "requested_at": requested, "received_at": received})
                    if _page_is_last(status, body):
                        break
            frame = pd.DataFrame(out, columns=["crawl_id", "state", "page", "status", "body",
                                               "requested_at", "received_at"])
            frame["status"] = frame["status"].astype("Int32")
            yield frame
    return fetch


def fetch_job_pages(regions: DataFrame, transport: Transport, run_tag: str, max_pages: int = 5,
                    parallelism: int | None = None) -> DataFrame:
    """Request pages of every region in `regions.state`; one row per response."""
    spark = regions.sparkSession
    n = parallelism or spark.sparkContext.defaultParallelism
    crawls = (regions.select("state").distinct()
              .withColumn("crawl_id", F.abs(F.xxhash64(F.lit(run_tag), "state")))
              .repartition(n, "state"))
    return fetch_crawls(crawls, transport, max_pages)


def fetch_crawls(crawls: DataFrame, transport: Callable, max_pages: int = 5, asked: str = "state") -> DataFrame:
    """Request pages of every crawl (crawl_id, state); one row per response.

    The transport gets the crawl's value of column `asked` and the page number.
    """
    schema = "crawl_id bigint, state string, page int, status int, body string, " \
             "requested_at timestamp, received_at timestamp"
    fetched = crawls.mapInPandas(_fetcher(transport, max_pages, asked), schema)
    return fetched.select(F.abs(F.xxhash64("crawl_id", "page")).alias("fetch_id"), "crawl_id", "state", "page",
                          "status", "body", "requested_at", "received_at")


def landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages landed below `path` so far."""
    try:
        return spark.read.schema(LANDED_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LANDED_SCHEMA)


def land_crawls(crawls: DataFrame, fetch: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """Land the pages of every crawl (crawl_id) once below `path`; returns all that have landed.

    `fetch` turns crawls into their pages, as `fetch_crawls` does. A task's crawls are landed as
    soon as the task is done, whatever becomes of the rest of the job, so a call after a stop
    requests only the crawls that are not there yet.
    """
    done = landed_pages(crawls.sparkSession, path).select("crawl_id").distinct()
    missing = crawls.join(done, "crawl_id", "left_anti")
    if count := missing.count():
        (fetch(missing.repartition(min(count, LANDING_TASKS), "crawl_id")).write.mode("append")
         # Each task's file moves to its place when the task commits, not when the job does.
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))
    return landed_pages(crawls.sparkSession, path)
