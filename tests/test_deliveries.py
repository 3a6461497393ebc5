"""Batches are recomputed from all rows of their keys, without reading or moving the others."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from odflows.streaming import deliveries as dv
from odflows.streaming.census_stream import LINE_SCHEMA, file_route_sums
from odflows.streaming.listings_stream import PAGE_SCHEMA, crawl_listings
from tests.conftest import rows


def test_only_batches_that_hold_a_touched_key_are_read_again(spark, out_dir):
    read = []

    def total(landed):
        read.append({part for part in ("batch=0", "batch=1", "batch=2") if any(f"landed/{part}/" in f for f in landed.inputFiles())})
        return landed.groupBy("key").agg(F.sum("value").alias("value"))

    for n, batch in enumerate([[(1, 10), (2, 20)], [(3, 30)], [(1, 1), (4, 40), (None, 5)]]):
        dv.recompute(spark, spark.createDataFrame(batch, "key bigint, value bigint"), n, out_dir, "key", total)
    assert read == [{"batch=0"}, {"batch=1"}, {"batch=0", "batch=2"}]
    assert rows(dv.current(spark, out_dir, "key", None), "key", "value") == [(1, 11), (2, 20), (3, 30), (4, 40)]


def test_earlier_rows_are_not_moved_to_find_those_of_touched_keys(spark, out_dir):
    plans = []

    def same(landed):
        plans.append(landed._jdf.queryExecution().executedPlan().toString())
        return landed

    for n in range(2):
        dv.recompute(spark, spark.createDataFrame([(1, n), (2, n)], "key bigint, value bigint"), n, out_dir, "key", same)
    assert "BroadcastHashJoin" in plans[1] and "hashpartitioning" not in plans[1]
    assert rows(dv.current(spark, out_dir, "key", None), "key", "value") == [(1, 0), (1, 1), (2, 0), (2, 1)]


def test_a_repeated_batch_counts_once(spark, out_dir):
    def count(landed):
        return landed.groupBy("key").agg(F.count("*").alias("n"))

    batch = spark.createDataFrame([(1, 1), (2, 1)], "key bigint, value bigint")
    for n in (0, 1, 1):
        dv.recompute(spark, batch, n, out_dir, "key", count)
    assert rows(dv.current(spark, out_dir, "key", None), "key", "n") == [(1, 2), (2, 2)]


def test_only_columns_of_parsed_moves_are_shuffled(spark):
    lines = [(1, "a.csv", 1, "State of Last Residence,State of Enumeration,Persons"), (2, "a.csv", 2, "A,B,5"),
             (2, "a.csv", 2, "A,B,5"), (3, "a.csv", 3, "A,B,7")]
    sums = file_route_sums(spark.createDataFrame(lines, LINE_SCHEMA))
    plan = sums._jdf.queryExecution().executedPlan().toString().splitlines()
    first = max(i for i, step in enumerate(plan) if "hashpartitioning(line_id" in step)
    assert any("Generate" in step for step in plan[first:])  # lines are parsed before the exchange
    assert rows(sums) == [("a.csv", "A", "B", 12.0)]


def test_listings_of_a_batch_are_not_shuffled(spark):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    first = (1, 1, "A", 1, 200, '{"results": [{"id": "x", "title": "made-up title"}, {"id": "y"}]}', at, at)
    pages = [first, first, (2, 1, "A", 3, 200, '{"results": [{"id": "z"}]}', at, at)]  # page 2 is missing
    listings = crawl_listings(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert "hashpartitioning" not in listings._jdf.queryExecution().executedPlan().toString()
    assert rows(listings, "fetch_id", "pos", "listing_id") == [(1, 0, "x"), (1, 1, "y")]
