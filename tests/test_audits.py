"""Audits of stored inputs, and the flow tables of past days."""

import json
from datetime import date

from odflows.operators.flows import daily_flow_tables
from odflows.plans.pipelines import write_daily_flows
from odflows.sources.census import census_file_drift
from odflows.sources.reports import report_audit


def flow(origin, destination, migrants, openings=0, tier="low", pressure=None):
    return {"origin": origin, "destination": destination, "migrants": migrants, "dest_job_openings": openings,
            "migration_pressure": migrants / (openings + 1) if pressure is None else pressure, "volume_category": tier}


def report(flows, routes, migrants, states):
    return {"summary": {"total_migration_routes": routes, "total_migrants": migrants, "states_covered": states},
            "migration_flows": flows, "job_openings_by_state": []}


def test_report_audit(spark):
    # Reports made up for the test.
    docs = [report([flow("A", "B", 300000.5, 2, "medium"), flow("B", "A", 7)], 2, 300007, 2),
            report([flow("A", "B", 5), flow("A", "B", 9, tier="high"), flow("C", "B", 9, pressure=9.1)], 2, 24, 3),
            {"summary": None, "migration_flows": [{}]}, {}]
    rows = [(i, json.dumps(d)) for i, d in enumerate(docs)] + [(8, "{} x"), (9, None)]
    got = report_audit(spark.createDataFrame(rows, "report_id long, doc string")).collect()
    assert sorted((r.report_id, r.problem, r.entries or 0) for r in got) == sorted([
        (1, "routes", 0), (1, "migrants", 0), (1, "states", 0), (1, "repeated_route", 1), (1, "order", 1),
        (1, "pressure", 1), (1, "tier", 1), (2, "no_summary", 0), (2, "no_openings", 0), (2, "tier", 1),
        (3, "no_summary", 0), (3, "no_flows", 0), (3, "no_openings", 0), (8, "unparsable", 0), (9, "unparsable", 0)])


def test_census_file_drift(spark):
    head = "state of last residence,state of enumeration,reason for migration,persons"
    files = {"a": [head, "X,Y,Work,1", "X,Y,Study,1"], "b": [head, "X,Y,Work,2", "X,Y,Marriage,2"],
             "c": [head.replace("persons", "persons,males"), "X,Y,work,1,1"], "d": [head], "e": [None, "X,Y,Work,1"]}
    rows = [(f, n + 1, line) for f, lines in files.items() for n, line in enumerate(lines) if line]
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                  "line_id long, source_file string, line_no int, line string")
    got = {r.source_file: tuple(r)[2:] for r in census_file_drift(lines).collect()}
    columns = ["persons", "reason_for_migration", "state_of_enumeration", "state_of_last_residence"]
    assert got == {"a": (True, [], [], ["Study"], []), "b": (True, [], [], ["Marriage"], []),
                   "c": (False, [], ["males"], ["work"], ["Work"]), "d": (True, [], [], [], ["Work"]),
                   "e": (False, columns, [], [], ["Work"])}
    assert census_file_drift(lines.limit(0)).count() == 0


def test_daily_flow_tables_are_replaced_by_day(spark, out_dir):
    routes = spark.createDataFrame([("A", "B", 10.0), ("B", "C", 4.0)], "origin string, destination string, migrants double")
    one, two = date(2026, 1, 1), date(2026, 1, 2)

    def write(openings, days):
        return write_daily_flows(daily_flow_tables(
            routes, spark.createDataFrame(openings, "state string, day date, openings long"),
            spark.createDataFrame([(d,) for d in days], "day date")), out_dir + "/daily")

    write([("B", one, 4), ("B", two, 1)], [one, one, two])
    stored = write([("B", two, 3)], [two])
    assert sorted(tuple(r)[:6] for r in stored.collect()) == [
        (one, "A", "B", 10.0, 4, 0), (one, "B", "C", 4.0, 0, 4), (two, "A", "B", 10.0, 3, 0), (two, "B", "C", 4.0, 0, 3)]
