"""Whole refreshes over small made-up tables: fixed places, changed inputs, failures and missing sources."""
import json
import os
from datetime import datetime, timezone

import pytest

from odflows.plans import refresh
from odflows.sources.fetch import fetch_crawls
from odflows.sources.outputs import OutputSet
from tests.conftest import rows

AS_OF = datetime(2026, 8, 22, 20, 46, tzinfo=timezone.utc)
PAGE = "<script>const REGION_COORDS = {}</script>"


@pytest.fixture(scope="module")
def tables(spark):
    def census(persons):
        lines = ["State of last residence,State of enumeration,Reason for migration,Persons,Males,Females",
                 f"A,B,Business,{persons},1,1", "B,A,Work/employment,7,1,1", "A,B,Study,5,1,1", "too,few"]
        return spark.createDataFrame([(i, "f.csv", i + 1, x) for i, x in enumerate(lines)], refresh.LINES_SCHEMA)
    return {"census": census, "pages": spark.createDataFrame([(1, "u", PAGE, AS_OF)], refresh.PAGES_SCHEMA),
            "crawls": spark.createDataFrame([(1, "A"), (2, "B")], "crawl_id bigint, state string"),
            "estimates": spark.createDataFrame([(1, "B", 3000), (2, "A", 999)], "estimate_id bigint, state string, openings bigint"),
            "routes": spark.createDataFrame([("A", "B", 50)], "origin string, destination string, persons bigint")}


def service(spark, folder, **ads):
    """A service with so many ads in each region; it logs what it is asked for."""
    def transport(state, page):
        with open(os.path.join(folder, "asked"), "a") as log:
            log.write(f"{state}{page} ")
        results = [{"id": f"{state}{i}", "title": "Cook"} for i in range(ads[state])] if page == 1 else []
        return 200, json.dumps({"results": results})
    return lambda crawls: fetch_crawls(crawls, transport)


def routes(flows):
    return {(r["origin"], r["destination"]): (r["rank"], r["migrants"], r["dest_job_openings"], r["origin_job_openings"])
            for r in flows.collect()}


def files(folder):
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(folder) for f in names}


def test_a_run_from_the_service_replaces_the_one_before(spark, tables, out_dir, monkeypatch):
    root = os.path.join(out_dir, "out")

    def run(census, **ads):
        return routes(refresh.fetch_and_refresh(spark, tables["crawls"], service(spark, out_dir, **ads), census, tables["pages"],
                                                root, AS_OF))
    census = tables["census"]
    assert run(census(20), A=1, B=2) == {("A", "B"): (1, 20, 2, 1), ("B", "A"): (2, 7, 1, 2)}
    places = {os.path.relpath(d, root) for d, _, names in os.walk(f"{root}/current") if names}
    assert run(census(20), A=1, B=2) == {("A", "B"): (1, 20, 2, 1), ("B", "A"): (2, 7, 1, 2)}
    assert run(census(20), A=4, B=2) == {("A", "B"): (1, 20, 2, 4), ("B", "A"): (2, 7, 4, 2)}  # the same run time, a changed service
    assert run(census(3), A=4, B=0) == {("B", "A"): (1, 7, 4, 0), ("A", "B"): (2, 3, 0, 4)}
    assert {os.path.relpath(d, root) for d, _, names in os.walk(f"{root}/current") if names} == places

    def read(name):
        return spark.read.parquet(f"{root}/current/{name}")
    assert rows(read("listings"), "listing_id") == [("A0",), ("A1",), ("A2",), ("A3",)]
    assert spark.read.option("header", True).csv(f"{root}/current/listings_csv").count() == 4
    assert rows(read("quarantine/job_pages"), "state", "page", "reason") == [("A", 2, "empty"), ("B", 1, "empty")]
    assert read("quarantine/census_lines").count() == 1 and read("landed_pages").count() == 3
    report = json.loads("\n".join(r[0] for r in spark.read.text(f"{root}/current/report/report.json").collect()))
    assert report["summary"]["total_migrants"] == 10 and report["generated_at"].startswith("2026-08-22T20:46")
    html = read("published/pages").first()["html"]
    assert '"total_migrants": 10' in html.replace('":10', '": 10').replace('" : 10', '": 10') and html.count("BEGIN GENERATED") == 1
    assert spark.read.text(f"{root}/current/published/last_updated").first()[0] == "23 Aug 2026, 02:16 IST"

    # A run that fails half-way changes no output.
    whole = files(f"{root}/current")
    def fail(*_):
        raise OSError("the disk is full")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "_report", fail)
        run(census(9), A=1, B=1)
    assert files(f"{root}/current") == whole


def test_a_stopped_run_goes_on_with_the_pages_it_has(spark, tables, out_dir):
    root = os.path.join(out_dir, "out")

    def run(until=None, **ads):
        return refresh.refresh(spark, root, None, tables["census"](20), tables["pages"], as_of=AS_OF, until=until,
                               crawls=tables["crawls"], fetch=service(spark, out_dir, **ads))
    assert run("flows", A=1, B=1).count() == 0 and not os.path.exists(f"{root}/current")
    asked = open(os.path.join(out_dir, "asked")).read()
    assert sorted(asked.split()) == ["A1", "A2", "B1", "B2"]
    assert routes(run(A=9, B=9))["A", "B"] == (1, 20, 1, 1)
    assert open(os.path.join(out_dir, "asked")).read() == asked
    assert routes(run(A=9, B=9))["A", "B"] == (1, 20, 9, 9)  # the next run asks again


def test_each_missing_source_is_replaced_by_itself(spark, tables, out_dir):
    pages = spark.createDataFrame(service(spark, out_dir, A=1, B=2)(tables["crawls"]).collect(), refresh.LANDED_SCHEMA)

    def run(job_pages, census, seed=42):
        flows = routes(refresh.refresh(spark, out_dir + "/out", job_pages, census, tables["pages"], tables["estimates"],
                                       tables["routes"], AS_OF, seed))
        used = refresh.current_run(spark, out_dir + "/out").first()
        return flows, used["listings_source"], used["migration_source"]
    census = tables["census"](20)
    assert run(pages, census) == ({("A", "B"): (1, 20, 2, 1), ("B", "A"): (2, 7, 1, 2)}, "job service", "census")
    assert run(pages, None) == ({("A", "B"): (1, 50, 2, 1)}, "job service", "sample routes")
    assert run(None, census) == ({("A", "B"): (1, 20, 3, 0), ("B", "A"): (2, 7, 0, 3)}, "opening estimates", "census")
    # No listing of the earlier runs is left in the CSV, and stand-ins aren't written there.
    assert sum(1 for f in files(out_dir + "/out/current/listings_csv").values() for x in f.splitlines() if b"Cook" in x or b"Job" in x) == 0
    first = rows(spark.read.parquet(out_dir + "/out/current/listings"), "estimate_id", "i", "category")
    run(None, census, seed=1)
    assert rows(spark.read.parquet(out_dir + "/out/current/listings"), "estimate_id", "i", "category") != first
    # Sources that exist without rows aren't missing.
    assert run(pages.limit(0), census.limit(0)) == ({}, "job service", "census")
    assert run(None, None) == ({("A", "B"): (1, 50, 3, 0)}, "opening estimates", "sample routes")


def test_an_interrupted_exchange_is_repaired(spark, out_dir):
    def write(folder, text):
        os.makedirs(os.path.join(out_dir, folder))
        with open(os.path.join(out_dir, folder, "x"), "w") as f:
            f.write(text)

    def content(folder):
        return open(os.path.join(out_dir, folder, "x")).read()
    write("moving", "old")
    write("next", "new")
    outputs = OutputSet(spark, out_dir)  # stopped before the new set was in place
    assert content("current") == "old" and content("next") == "new"
    outputs.exchange()
    assert content("current") == "new" and content("next") == "old"
    os.rename(os.path.join(out_dir, "next"), os.path.join(out_dir, "moving"))
    OutputSet(spark, out_dir)  # stopped before the old set was aside
    assert content("current") == "new" and content("next") == "old"


def test_stopped_and_whole_runs_agree(spark, data_root, out_dir):
    inputs = [spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("job_pages", "census_lines", "dashboard_pages")]
    whole = refresh.live_refresh(spark, *inputs, f"{out_dir}/a", AS_OF)
    refresh.live_refresh(spark, *inputs, f"{out_dir}/b", AS_OF, until="flows")
    assert not os.path.exists(f"{out_dir}/b/current")
    assert rows(refresh.live_refresh(spark, *inputs, f"{out_dir}/b", AS_OF)) == rows(whole)
    a, b = (rows(spark.read.parquet(f"{out_dir}/{x}/current/published/pages")) for x in "ab")
    assert a == b
