"""Openings, turnover and labour-market areas over small made-up tables."""
import json
from datetime import datetime, timezone

import pytest

from odflows.operators import graph
from odflows.operators import listings as ls
from odflows.sources import job_pages as jp
from tests.conftest import rows, srt
from tests.test_job_pages import page, pages_df


def test_openings_are_scaled_to_the_reported_total(spark):
    def ads(*labels, **more):
        return json.dumps({"results": [{"category": {"label": x}} for x in labels], **more})
    df = pages_df(spark, [
        page(1, 1, "A", 1, text=ads("IT", "IT", count=900)),  # an earlier crawl
        page(2, 2, "A", 1, text=ads("IT", "IT", None, count=80)), page(3, 2, "A", 2, text=ads("Other", count=5)),
        page(3, 2, "A", 2, text=ads("Other", count=5)), page(4, 2, "A", 3, text=ads(count=80)),
        page(5, 3, "B", 1, text=ads("IT", "Law", count="70")), page(6, 4, "C", 1, text=ads("IT", "Law", count=1)),
        page(7, 5, "D", 1, text=ads("IT")), page(8, 5, "D", 2, text=ads("IT", count=60)), page(9, 6, "E", 1, status=500)])
    got = rows(ls.market_openings(jp.ingest_listings(df), jp.latest_crawls(df)))
    assert got == srt([("A", "IT", 2, 40.0), ("A", None, 1, 20.0), ("A", "Other", 1, 20.0), ("B", "IT", 1, 1.0), ("B", "Law", 1, 1.0),
                       ("C", "IT", 1, 1.0), ("C", "Law", 1, 1.0), ("D", "IT", 2, 2.0)])


def test_turnover_counts_an_ad_once(spark):
    def at(month, day, hour=0):
        return datetime(2026, month, day, hour, tzinfo=timezone.utc)
    current = spark.createDataFrame([
        ("1", "A", "Cook", "X", at(1, 5), at(1, 8)), ("2", "A", " cook ", "x", at(2, 1), at(2, 4, 12)),  # posted again
        ("3", "A", "Nurse", "X", at(1, 31, 20), at(2, 1, 20)),  # already February at +05:30
        ("4", "A", None, "X", at(1, 2), at(5, 1)), ("5", "B", "Cook", "X", at(3, 1), at(3, 1))],
        "listing_id string, state string, title string, company string, first_seen timestamp, last_seen timestamp")
    assert rows(ls.vacancy_turnover(current)) == srt([
        ("A", "2026-01", 2, 0, 2, None), ("A", "2026-02", 1, 2, 1, pytest.approx((30.5 + 1) / 2)), ("A", "2026-03", 0, 0, 1, None),
        ("A", "2026-04", 0, 0, 1, None), ("A", "2026-05", 0, 0, 1, None), ("B", "2026-03", 1, 0, 1, None)])
    assert ls.vacancy_turnover(current.limit(0)).count() == 0


def test_long_chains_of_regions_end_at_their_centre(spark):
    n = 40  # region i sends most people to i + 1, which takes in more
    routes = [(f"{i:02}", f"{i + 1:02}", 100.0 + i) for i in range(n)] + [("x", "y", 5.0), ("y", "x", 5.0), ("z", "z", 9.0)]
    got = {r["state"]: tuple(r)[1:] for r in graph.labour_catchments(
        spark.createDataFrame(routes, "origin string, destination string, migrants double")).collect()}
    assert got["00"] == (0.0, "01", "40", 40) and got["40"] == (139.0, None, "40", 0) and got["17"][3] == 23
    assert got["x"] == (5.0, None, "x", 0) and got["y"] == (5.0, "x", "x", 1) and "z" not in got
