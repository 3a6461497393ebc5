"""Balanced flows over small made-up tables."""
import numpy as np
import pytest

from odflows.operators.balance import balance_flows


def _inputs(spark, states, routes, openings):
    return (spark.createDataFrame([(s,) for s in states], "state string"),
            spark.createDataFrame(routes, "origin string, destination string, migrants double"),
            spark.createDataFrame(openings, "state string, job_openings bigint"))


def test_both_conditions_hold_and_the_form_is_kept(spark):
    states = "ABCD"
    routes = [("A", "B", 900.0), ("A", "A", 50.0), ("B", "C", 3e5), ("C", "A", 7.5), ("C", "B", -4.0), ("Z", "A", 1e9)]
    got = balance_flows(*_inputs(spark, states, routes, [("A", 9), ("B", 0), ("C", 99), ("Z", 5)])).collect()
    assert len(got) == 16
    m, x = np.zeros((4, 4)), np.zeros((4, 4))
    for r in got:
        at = states.index(r["origin"]), states.index(r["destination"])
        m[at], x[at] = r["migrants"], r["balanced"]
    assert m[2, 1] == 0 and m.sum() == 900 + 50 + 3e5 + 7.5
    assert x.sum(1) == pytest.approx(m.sum(1), rel=1e-7) and (x[3] == 0).all()
    assert np.ptp(x.sum(0) / [10, 1, 100, 1]) < 1e-7 * x.sum()
    form = x[:3] / (m[:3] + 1)  # a(origin) * b(destination): every 2 x 2 part has no determinant
    assert form[1:, 1:] * form[0, 0] == pytest.approx(form[1:, :1] * form[:1, 1:], rel=1e-9)


def test_no_migrants_or_regions(spark):
    regions, routes, openings = _inputs(spark, "AB", [("A", "B", -1.0)], [])
    assert {r["balanced"] for r in balance_flows(regions, routes, openings).collect()} == {0.0}
    assert balance_flows(regions.limit(0), routes, openings).count() == 0
