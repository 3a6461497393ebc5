"""The flow table kept current while job pages arrive, and a feed of the routes that each day changed.

A run has two steps. The first follows the stream of pages. Each crawl's pages are kept as keyed
stream state, in a few numbers a page, so a batch reads and writes only the crawls that it
touches. A crawl's contribution to the openings is a series of changes by day of arrival. When a
page is added, the difference to the series handed on before is handed on, so the sum of all
differences is right however pages are split into batches.

The second step adds up the new differences by region and day and finds the routes whose openings
changed at either end. It stores these rows, the flow table and the openings as a new version,
which counts once its entry in `published` is written. A stopped run is repeated from there, so
no change is lost or handed on twice.

For very many crawls, let the session keep stream state on disk
(`spark.sql.streaming.stateStore.providerClass`, RocksDB).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from odflows.functions.clock import local_date
from odflows.functions.flowmath import pressure, volume_tier
from odflows.operators.flows import FLOW_COLUMNS, flow_table
from odflows.sources import job_pages as jp
from odflows.streaming.deliveries import read_or_none
from odflows.streaming.listings_stream import PAGE_SCHEMA

PAGE_FIELDS = ["fetch_id", "page", "day", "titled", "bad", "state"]  # `day` counts from 1970-01-01
CRAWL_STATE = "pages array<struct<fetch_id bigint, page int, day int, titled int, bad boolean, state string>>"
CHANGE_SCHEMA = "day int, state string, change bigint"
FEED_SCHEMA = ("day date, origin string, destination string, migrants double, dest_job_openings bigint, "
               "origin_job_openings bigint, migration_pressure double, volume_category string")


def crawl_changes(pages: list[tuple], max_pages: int) -> Counter:
    """How a crawl's openings change by (day, state), for pages with the fields `PAGE_FIELDS`.

    Each day on which a page arrived has an entry, also where nothing changes. A late page can
    bring back the pages after it, and a late bad page takes them away.
    """
    changes, before = Counter(), Counter()
    for day in sorted({p[2] for p in pages}):
        arrived = [p for p in pages if p[2] <= day]
        present = {p[1] for p in arrived}
        stops = [p[1] for p in arrived if p[4]] + [n for n in range(1, max_pages + 1) if n not in present]
        end = min([*stops, max_pages + 1])
        now = Counter()
        for _, page, _, titled, _, state in arrived:
            now[state] += titled if page < end else 0
        for state in now:
            changes[day, state] = now[state] - before[state]
        before = now
    return changes


def _follow_crawls(max_pages: int):
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        earlier = [tuple(p) for p in state.get[0]] if state.exists else []
        pages = {p[0]: p for p in earlier}
        for batch in batches:
            for p in batch[PAGE_FIELDS].drop_duplicates("fetch_id").itertuples(index=False, name=None):
                pages.setdefault(int(p[0]), (*map(int, p[:4]), bool(p[4]), p[5]))
        if len(pages) == len(earlier):
            return
        state.update(([*pages.values()],))
        changes, known = crawl_changes([*pages.values()], max_pages), crawl_changes(earlier, max_pages)
        rows = [(*at, changes[at] - known[at]) for at in changes if at not in known or changes[at] != known[at]]
        yield pd.DataFrame(rows, columns=["day", "state", "change"])
    return follow


def follow_pages(spark: SparkSession, deliveries_dir: str, state_dir: str, files_per_batch: int = 1,
                 max_pages: int = jp.DEFAULT_MAX_PAGES) -> None:
    """Take in the page deliveries present now; store how they change the openings by day and region."""
    pages = (spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .option("recursiveFileLookup", "true").parquet(deliveries_dir))
    narrow = jp.page_summaries(pages, titled=jp.titled_results()).select(
        "crawl_id", "fetch_id", "page", F.unix_date(local_date(F.col("received_at"))).alias("day"),
        F.greatest("titled", F.lit(0)).alias("titled"), F.col("reason").isNotNull().alias("bad"), "state")
    changes = narrow.groupBy("crawl_id").applyInPandasWithState(
        _follow_crawls(max_pages), CHANGE_SCHEMA, CRAWL_STATE, "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("day", "state").agg(F.sum("change").alias("change"))
         .write.mode("overwrite").parquet(f"{state_dir}/changes/batch={batch_id}"))

    (changes.writeStream.outputMode("update").foreachBatch(store)
     .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def changed_routes(routes: DataFrame, openings: DataFrame, changes: DataFrame, every_route_on: DataFrame | None = None) -> DataFrame:
    """The routes whose openings change on a day, with their values at the end of that day.

    `openings` (state, job_openings) holds before the first day of `changes` (day, state, change).
    With `every_route_on`, one row with a `day` up to the first change, every route has a row on it.
    """
    so_far = Window.partitionBy("state").orderBy("day")
    series = (changes.where("change != 0").join(openings, "state", "left")
              .select("day", "state", (F.coalesce("job_openings", F.lit(0)) + F.sum("change").over(so_far)).alias("now")))

    def at(end: str, other: str) -> DataFrame:
        return (routes.join(series.withColumnRenamed("state", end), end)
                .select("day", "origin", "destination", "migrants", F.col("now").alias(end[:4]), F.lit(None).cast("bigint").alias(other[:4])))
    touched = at("destination", "origin").unionByName(at("origin", "destination"))
    if every_route_on is not None:
        none = F.lit(None).cast("bigint")
        touched = touched.unionByName(routes.crossJoin(F.broadcast(every_route_on)).select(
            "day", "origin", "destination", "migrants", none.alias("dest"), none.alias("orig")))
    rows = touched.groupBy("day", "origin", "destination", "migrants").agg(F.max("dest").alias("dest"), F.max("orig").alias("orig"))
    route = Window.partitionBy("origin", "destination").orderBy("day")
    for end, column in (("destination", "dest"), ("origin", "orig")):
        before = openings.select(F.col("state").alias(end), F.col("job_openings").alias("before"))
        rows = (rows.join(before, end, "left")
                .withColumn(column, F.coalesce(F.last(column, ignorenulls=True).over(route), "before", F.lit(0))).drop("before"))
    return rows.select("day", "origin", "destination", "migrants", F.col("dest").alias("dest_job_openings"),
                       F.col("orig").alias("origin_job_openings"), pressure(F.col("migrants"), F.col("dest")).alias("migration_pressure"),
                       volume_tier(F.col("migrants")).alias("volume_category"))


def publish_changes(spark: SparkSession, routes: DataFrame, state_dir: str) -> None:
    """Store the changed routes of all days that arrived since the last version, and the new flow table.

    A day is handed on once. Pages that turn up for such a day afterwards count on the next new day.
    """
    log = read_or_none(spark, f"{state_dir}/published")
    last = log.orderBy(F.desc("version")).first() if log is not None else None
    changes = read_or_none(spark, f"{state_dir}/changes")
    if changes is None:
        return
    if last is not None:
        changes = changes.where(F.col("batch") > last["batch"])
        openings = spark.read.parquet(f"{state_dir}/openings/version={last['version']}")
    else:
        openings = spark.createDataFrame([], "state string, job_openings bigint")
    new = changes.agg(F.min(F.when(F.col("day") > (last["day"] if last else -1), F.col("day"))).alias("first"),
                      F.max("day").alias("day"), F.max("batch").alias("batch")).first()
    if new["first"] is None:
        return
    version = last["version"] + 1 if last else 0
    daily = (changes.groupBy(F.date_from_unix_date(F.greatest("day", F.lit(new["first"]))).alias("day"), "state")
             .agg(F.sum("change").alias("change")))
    first = None if last else spark.range(1).select(F.date_from_unix_date(F.lit(new["first"])).alias("day"))
    changed_routes(routes, openings, daily, first).write.mode("overwrite").parquet(f"{state_dir}/feed/version={version}")
    (openings.unionByName(daily.select("state", F.col("change").alias("job_openings")))
     .groupBy("state").agg(F.sum("job_openings").alias("job_openings"))
     .write.mode("overwrite").parquet(f"{state_dir}/openings/version={version}"))
    flow_table(routes, spark.read.parquet(f"{state_dir}/openings/version={version}")) \
        .write.mode("overwrite").parquet(f"{state_dir}/flows/version={version}")
    spark.createDataFrame([(new["day"], new["batch"])], "day int, batch int").coalesce(1) \
        .write.mode("overwrite").parquet(f"{state_dir}/published/version={version}")


def _published(spark: SparkSession, state_dir: str, table: str, schema: str, latest: bool) -> DataFrame:
    log = read_or_none(spark, f"{state_dir}/published")
    if log is None:
        return spark.createDataFrame([], schema)
    last = log.agg(F.max("version")).first()[0]
    stored = spark.read.parquet(f"{state_dir}/{table}")
    return stored.where(F.col("version") == last if latest else F.col("version") <= last).drop("version")


def current_flows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The flow table as of the last day handed on."""
    return _published(spark, state_dir, "flows", FEED_SCHEMA.removeprefix("day date, "), latest=True).select(FLOW_COLUMNS)


def flow_change_feed(spark: SparkSession, deliveries_dir: str, routes: DataFrame, state_dir: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Take in new page deliveries, which should hold whole days, and return the feed of all days so far.

    One row per day on which a page arrived and route whose openings it changed, with the route's new
    values; on the first day every route has a row. `routes` are the route totals, the same in each run.
    """
    follow_pages(spark, deliveries_dir, state_dir, files_per_batch)
    publish_changes(spark, routes, state_dir)
    return _published(spark, state_dir, "feed", FEED_SCHEMA, latest=False).select("day", *FLOW_COLUMNS)
