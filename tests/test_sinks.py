"""Round trips through the CSV, JSON and page writers."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from odflows.operators import flows as fl
from odflows.operators import report as rp
from odflows.plans import pipelines as pl
from odflows.sources import job_pages as jp
from odflows.sources import sinks
from odflows.sources.estimates import expand_counts
from tests.conftest import rows


def test_listings_csv_round_trip(spark, out_dir):
    # Made-up listing text with commas, quotes, line breaks, padding and an empty title.
    items = [{"id": "1", "title": ' Nurse, "night" ', "company": {"display_name": "A\nB"}, "salary_min": 1.5e7},
             {"id": "2", "title": "", "category": {"label": None}}, {"title": None}]
    pages = spark.createDataFrame(
        [(1, 1, "S", 1, 200, json.dumps({"results": items}), datetime(2026, 1, 1), datetime(2026, 1, 1))],
        "fetch_id bigint, crawl_id bigint, state string, page int, status int, body string, "
        "requested_at timestamp, received_at timestamp")
    listings = jp.ingest_listings(pages)
    path = os.path.join(out_dir, "listings")
    sinks.write_csv(listings, path)
    back = pl.read_listings_csv(spark, path)
    want = listings.select(*[F.coalesce(c, F.lit("")).alias(c) if c in pl.LISTING_TEXT else F.col(c)
                             for c in jp.LISTING_COLUMNS])
    assert rows(back) == rows(want)
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline()
    assert header.strip() == ",".join(jp.LISTING_COLUMNS)


def test_flows_csv_keeps_rank_order(spark, out_dir):
    data = [(f"o{i:03d}", "d, x" if i % 2 else 'q"d', float(i % 7), i, 0, 1.0, "low") for i in range(300)]
    flows = spark.createDataFrame(data, pl.FLOW_SCHEMA).repartition(5)
    back = pl.write_flows_csv(flows, os.path.join(out_dir, "flows"))
    assert rows(back) == rows(fl.rank_routes(flows))


def test_report_json_round_trip(spark, out_dir):
    flows = spark.createDataFrame([("A", "B", 3.0, 1, None, 1.5, "low"), ("B</", "A", 9.0, 0, 2, 9.0, "low")],
                                  pl.FLOW_SCHEMA)
    listings = spark.createDataFrame([("A", "t", "IT"), ("B", None, None)], "state string, title string, category string")
    report = rp.nested_report(flows, listings, fl.openings_by_state_category(listings))
    back = pl.write_report(report, out_dir, sections=True)
    assert back.collect() == report.collect()
    text = "".join(open(os.path.join(out_dir, "report.json", f)).read()
                   for f in os.listdir(os.path.join(out_dir, "report.json")) if f.startswith("part-"))
    doc = json.loads(text)
    assert list(doc) == ["generated_at", "summary", "migration_flows", "job_openings_by_state"]
    assert doc["migration_flows"][1]["origin_job_openings"] is None


def test_pages_never_overwrite_input(spark, out_dir):
    pages = spark.createDataFrame([(1, "u", "<p/>", "stamp")], "page_id bigint, url string, html string, last_updated string")
    with pytest.raises(ValueError):
        sinks.write_pages(pages, out_dir, [out_dir])


def test_expand_counts(spark):
    est = spark.createDataFrame([(1, "A", 999), (2, "B", 48000), (3, "C", 54000), (4, "D", None), (5, "E", -1)],
                                "estimate_id bigint, state string, openings bigint")
    out = expand_counts(est)
    counts = dict(rows(out.groupBy("estimate_id").count()))
    assert counts == {2: 48, 3: 50}
    first = out.filter("estimate_id = 2 AND i = 0").first()
    assert (first["title"], first["company"], first["salary_min"]) == ("Job 1", "Company 0", 300000.0)
    assert rows(out, "estimate_id", "i", "category") == rows(expand_counts(est.repartition(3)), "estimate_id", "i",
                                                            "category")
