"""The feed of changed routes equals the flow tables of all days, compared one by one. All rows are made up."""
import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from odflows.functions.clock import local_date
from odflows.operators import flows as fl
from odflows.sources import job_pages as jp
from odflows.streaming import flow_feed as ff
from tests.conftest import rows
from tests.test_job_pages import pages_df

ROUTES = [("A", "B", 2e6), ("B", "A", 10.0), ("A", "A", 4e5), ("C", "B", 7.0), ("X", "Y", 1.0)]


def _pages(seed=3):
    """Crawls of three regions whose pages arrive over days, some bad, missing, repeated or with untitled ads."""
    rng, out = random.Random(seed), []
    start = datetime(2026, 1, 1, 16, tzinfo=timezone.utc)  # local midnight is at 18:30 UTC
    for crawl in range(14):
        asked = start + timedelta(hours=7 * crawl)
        for number in range(1, rng.choice([2, 4, 7])):
            ads = [rng.choice([{"title": "Cook"}, {"title": None}, {}]) for _ in range(rng.choice([0, 1, 3, 3]))]
            late = rng.choice([timedelta(seconds=1), timedelta(hours=20), timedelta(days=3)])
            page = (100 * crawl + number, crawl, "ABC"[crawl % 3], number, rng.choice([200, 200, 200, 500]),
                    rng.choice([json.dumps({"results": ads})] * 5 + ["[]"]), asked, asked + late)
            out += [page] * rng.choice([1, 1, 2])
    return out


def _by_day(spark, pages, routes):
    """The changed rows, from a whole flow table for every day."""
    data = pages_df(spark, pages).withColumn("day", local_date(F.col("received_at"))).cache()
    before, out = {}, []
    for day in sorted(r["day"] for r in data.select("day").distinct().collect()):
        openings = fl.openings_by_state(jp.ingest_listings(data.where(F.col("day") <= F.lit(day))))
        now = {tuple(r)[:2]: tuple(r) for r in fl.flow_table(routes, openings).collect()}
        out += [(day, *r) for route, r in now.items() if before.get(route) != r]
        before = now
    return sorted(out), before


@pytest.fixture(scope="module")
def expected(spark):
    routes = spark.createDataFrame(ROUTES, "origin string, destination string, migrants double")
    return routes, *_by_day(spark, _pages(), routes)


@pytest.mark.parametrize("cuts", [[], [2], [1, 2, 4]])
def test_feed_does_not_depend_on_runs(spark, out_dir, expected, cuts):
    routes, want, last = expected
    data = pages_df(spark, _pages()).withColumn("day", local_date(F.col("received_at")))
    days = [r["day"] for r in data.select("day").distinct().orderBy("day").collect()]
    for i, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(days)])):
        data.where(F.col("day").isin(days[lo:hi])).drop("day").coalesce(2).write.parquet(f"{out_dir}/in/{i}")
        got = ff.flow_change_feed(spark, f"{out_dir}/in", routes, f"{out_dir}/state")
    assert sorted(tuple(r) for r in got.collect()) == want
    assert rows(ff.current_flows(spark, f"{out_dir}/state")) == sorted(last.values(), key=str)
    again = ff.flow_change_feed(spark, f"{out_dir}/in", routes, f"{out_dir}/state")  # nothing new
    assert again.count() == len(want)


def test_a_run_stopped_before_its_entry_is_repeated(spark, out_dir, expected, monkeypatch):
    routes, want, _ = expected
    pages_df(spark, _pages()).write.parquet(f"{out_dir}/in")
    with monkeypatch.context() as m:
        def stop(*_):
            raise RuntimeError("stopped")
        m.setattr(ff, "flow_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ff.flow_change_feed(spark, f"{out_dir}/in", routes, f"{out_dir}/state")
        assert ff.current_flows(spark, f"{out_dir}/state").count() == 0
    got = ff.flow_change_feed(spark, f"{out_dir}/in", routes, f"{out_dir}/state")
    assert sorted(tuple(r) for r in got.collect()) == want


def test_pages_for_a_day_handed_on_count_on_the_next(spark, out_dir):
    def page(fetch, day, hour):
        at = datetime(2026, 1, day, hour, tzinfo=timezone.utc)
        return fetch, fetch, "B", 1, 200, '{"results": [{}]}', at, at
    routes = spark.createDataFrame([("A", "B", 9.0)], "origin string, destination string, migrants double")
    seen = []
    for i, page_row in enumerate([page(1, 5, 1), page(2, 5, 2), page(3, 6, 1)]):
        pages_df(spark, [page_row]).write.parquet(f"{out_dir}/in/{i}")
        feed = ff.flow_change_feed(spark, f"{out_dir}/in", routes, f"{out_dir}/state")
        seen.append([(r["day"].day, r["dest_job_openings"]) for r in feed.orderBy("day").collect()])
    assert seen == [[(5, 1)], [(5, 1)], [(5, 1), (6, 3)]]
