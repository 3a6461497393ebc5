"""The flow table on a hand-made case with known answers.

Listings and migration rows are built so that the rounding, the inclusive tier
bounds, unmatched ends, null keys, all-null sums and self-routes all occur.
"""

import pytest
from pyspark.sql import functions as F

from odflows.operators import flows as fl
from odflows.operators import regions as rg
from odflows.operators import report as rp
from tests.conftest import rows, srt

LISTINGS = ([("A", "x", "IT")] * 5 + [("A", "", "Retail"), ("A", "x", None)] + [("A", None, "IT")] * 2
            + [("B", "x", "IT")] * 39 + [("C", None, "Other"), (None, "x", "IT")])
MIGRATION = [
    ("B", "A", "Work", 1), ("A", "B", "BUSINESS", 20), ("A", "B", "work/employment", 3),
    ("A", "Z", "employment", 1000000), ("Z", "A", "work", 999999), ("A", "C", "work", 300000),
    ("C", "A", "work", 299999), ("A", "A", "work", 23), ("B", "C", "work", None),
    (None, "A", "work", 7), ("A", None, "work", 7),
]
EXPECTED = [
    ("A", "Z", 1000000.0, 0, 7, 1000000.0, "high"),
    ("Z", "A", 999999.0, 7, 0, 124999.88, "medium"),
    ("A", "C", 300000.0, 0, 7, 300000.0, "medium"),
    ("C", "A", 299999.0, 7, 0, 37499.88, "low"),
    ("A", "A", 23.0, 7, 7, 2.88, "low"),
    ("A", "B", 23.0, 39, 7, 0.57, "low"),
    ("B", "A", 1.0, 7, 39, 0.12, "low"),
    ("B", "C", 0.0, 0, 39, 0.0, "low"),
]


@pytest.fixture()
def inputs(spark):
    listings = spark.createDataFrame(LISTINGS, "state string, title string, category string")
    migration = spark.createDataFrame(MIGRATION, "origin string, destination string, reason string, persons bigint")
    return listings, migration


def test_flow_table(spark, inputs):
    listings, migration = inputs
    flows = fl.flow_table(fl.route_totals(migration), fl.openings_by_state(listings))
    assert rows(flows, *fl.FLOW_COLUMNS) == srt(EXPECTED)
    ranked = fl.rank_routes(flows).orderBy("rank").collect()
    assert [(r["rank"], r["origin"], r["destination"]) for r in ranked][4:6] == [(5, "A", "A"), (6, "A", "B")]
    assert [r["rank"] for r in ranked] == list(range(1, 9))
    top = fl.top_routes(flows, k=5).orderBy("rank").collect()
    assert [(r["origin"], r["destination"]) for r in top][-1] == ("A", "A")


def test_three_job_counts_differ(spark, inputs):
    listings, migration = inputs
    openings = dict(rows(fl.openings_by_state(listings)))
    assert openings == {"A": 7, "B": 39, "C": 0}
    cats = fl.openings_by_state_category(listings)
    hot = dict(rows(cats.groupBy("state").agg(F.sum("count"))))
    assert hot == {"A": 8, "B": 39, "C": 1}
    flows = fl.flow_table(fl.route_totals(migration), fl.openings_by_state(listings))
    kpi = rp.summary_kpis(flows, listings).first()
    assert tuple(kpi) == (50, 8, 2600045, 4)


def test_views(spark, inputs):
    listings, migration = inputs
    routes = fl.route_totals(migration)
    flows = fl.flow_table(routes, fl.openings_by_state(listings))
    assert fl.routes_by_volume(flows, ["medium"], 300000).count() == 2
    net = {r["state"]: (r["inflow"], r["outflow"], r["within"], r["net"])
           for r in rg.net_migration_by_state(routes).collect()}
    assert net["A"] == (1.0 + 999999 + 299999, 20 + 3 + 1000000 + 300000.0, 23.0,
                        1.0 + 999999 + 299999 - (1000023 + 300000.0))
    assert sum(v[3] for v in net.values()) == 0
    recip = rows(rg.route_reciprocity(routes), "region_a", "region_b", "ab", "ba")
    assert recip == srt([("A", "B", 23.0, 1.0), ("A", "C", 300000.0, 299999.0), ("A", "Z", 1000000.0, 999999.0)])
    matrix = rows(rg.top_region_matrix(flows, k=2), "origin", "destination", "origin_rank", "destination_rank")
    assert matrix == srt([("A", "Z", 1, 2), ("Z", "A", 2, 1)])
    shares = {r["state"]: r["share"] for r in rg.sector_density(fl.openings_by_state_category(listings), ["IT"])
              .collect()}
    assert shares == pytest.approx({"A": 7 / 46, "B": 39 / 46})
    top_o = rows(rg.top_origins_per_destination(routes, k=1), "destination", "origin", "share")
    assert {(d, o): s for d, o, s in top_o}["A", "Z"] == pytest.approx(999999 / (999999 + 299999 + 10 + 1), rel=1e-4)


def test_nested_report_orders_lists(spark, inputs):
    listings, migration = inputs
    flows = fl.flow_table(fl.route_totals(migration), fl.openings_by_state(listings))
    rep = rp.nested_report(flows, listings, fl.openings_by_state_category(listings)).first()
    assert [(f["origin"], f["destination"]) for f in rep["migration_flows"]][:2] == [("A", "Z"), ("Z", "A")]
    counts = [c["count"] for c in rep["job_openings_by_state"]]
    assert counts == sorted(counts, reverse=True)
    assert rep["generated_at"] == "2026-08-22T20:46:00.000000"
    assert rep["summary"]["total_migrants"] == 2600045
