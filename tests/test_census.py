from pyspark.sql import functions as F

from odflows.operators.flows import route_totals
from odflows.sources import census as cs
from tests.conftest import rows, srt


def lines_df(spark, files):
    data, line_id = [], 0
    for name, lines in files.items():
        for i, text in enumerate(lines, start=1):
            line_id += 1
            data.append((line_id, name, i, text))
    return spark.createDataFrame(data, "line_id bigint, source_file string, line_no int, line string")


FILES = {
    "a.csv": [
        " State of Last Residence ,State of Enumeration,Reason for Migration,Persons,Males,Females",
        "A,B,Work,10,6,4",
        '"C, Rural",B,BUSINESS,5.0,,',
        "A,B, work,7,1,1",           # untrimmed reason: rejected by the work filter
        "",
        "A,B,Marriage,3,1,2",
        'A,B,Work,"1,234",1,1',     # thousands separator: not numeric
        "A,B,Work,2",               # too few fields
        "NA,B,Work,4,2,2",          # missing origin
        'A,"say ""hi""",work/employment,1.5,N/A,-',
    ],
    "b.csv": [
        "state_of_enumeration,state_of_last_residence,persons",
        "B,A,100",
        "A,A,NULL",
    ],
    "c.csv": [
        "State of Last Residence,State of Enumeration,Reason for  Migration,Persons",
        "A,B,Marriage,8",
    ],
    "d.csv": [
        "state_of_last_residence,state_of_enumeration,total",
        "A,B,9",
    ],
    "e.csv": [
        "persons,state_of_last_residence,state_of_enumeration,persons",
        "1,A,B,2",
    ],
}


def test_census_scan_parses_each_file_with_its_own_header(spark):
    got = rows(cs.census_scan(lines_df(spark, FILES)))
    assert got == srt([
        ("a.csv", 2, "A", "B", "Work", 10.0, 6.0, 4.0),
        ("a.csv", 3, "C, Rural", "B", "BUSINESS", 5.0, None, None),
        ("a.csv", 4, "A", "B", " work", 7.0, 1.0, 1.0),
        ("a.csv", 6, "A", "B", "Marriage", 3.0, 1.0, 2.0),
        ("a.csv", 9, None, "B", "Work", 4.0, 2.0, 2.0),
        ("b.csv", 2, "A", "B", None, 100.0, None, None),
        ("b.csv", 3, "A", "A", None, None, None, None),
        ("c.csv", 2, "A", "B", None, 8.0, None, None),
    ])


def test_reject_lines_and_law(spark):
    lines = lines_df(spark, FILES)
    rejected = rows(cs.census_reject_lines(lines), "source_file", "line_no", "reason")
    assert rejected == srt([
        ("a.csv", 7, "not_numeric"), ("a.csv", 8, "field_count"), ("a.csv", 10, "not_numeric"),
        ("d.csv", 2, "file_rejected"), ("e.csv", 2, "file_rejected"),
    ])
    data_lines = lines.filter((F.col("line_no") != 1) & (F.col("line") != "")).count()
    assert cs.census_scan(lines).count() + len(rejected) == data_lines


def test_file_validation(spark):
    v = {r["source_file"]: r for r in cs.census_file_validation(lines_df(spark, FILES)).collect()}
    assert v["a.csv"]["header"] == ["state_of_last_residence", "state_of_enumeration", "reason_for_migration",
                                   "persons", "males", "females"]
    assert v["a.csv"]["accepted"] and v["a.csv"]["has_reason"]
    assert (v["a.csv"]["data_lines"], v["a.csv"]["rejected_lines"], v["a.csv"]["work_lines"]) == (8, 3, 3)
    assert v["c.csv"]["header"][2] == "reason_for__migration" and not v["c.csv"]["has_reason"]
    assert v["c.csv"]["work_lines"] == 1
    assert v["d.csv"]["missing"] == ["persons"] and not v["d.csv"]["accepted"]
    assert v["e.csv"]["duplicated"] == ["persons"] and not v["e.csv"]["accepted"]
    assert v["b.csv"]["work_lines"] == 2


def test_work_filter_and_route_totals(spark):
    lines = lines_df(spark, FILES)
    kept = rows(cs.load_work_migration(lines), "source_file", "line_no")
    assert kept == srt([("a.csv", 2), ("a.csv", 3), ("a.csv", 9), ("b.csv", 2), ("b.csv", 3), ("c.csv", 2)])
    totals = rows(route_totals(cs.load_work_migration(lines)))
    assert totals == srt([("A", "B", 118.0), ("C, Rural", "B", 5.0), ("A", "A", 0.0)])


def test_missing_tokens_are_exact(spark):
    files = {"f.csv": ["state_of_last_residence,state_of_enumeration,persons",
                       "None,<NA>,#N/A", "na,-,12.5", " NA,B,+3"]}
    got = rows(cs.census_scan(lines_df(spark, files)), "origin", "destination", "persons")
    assert got == srt([(None, None, None), ("na", "-", 12.5), (" NA", "B", 3.0)])


def test_stored_lines_give_the_same_rows_and_rejects(spark, out_dir):
    lines = lines_df(spark, FILES)
    for name, some in (("all", lines), ("none", lines.limit(0)), ("good", lines.where("source_file = 'b.csv'"))):
        cs.store_lines(cs.parse_lines(some, cs.header_positions(some)), f"{out_dir}/{name}")
        assert rows(cs.stored_migration(spark, f"{out_dir}/{name}")) == rows(cs.load_work_migration(some))
        assert rows(cs.stored_rejects(spark, f"{out_dir}/{name}")) == rows(cs.census_reject_lines(some))


def test_lines_are_not_moved_to_meet_their_headers(spark, out_dir):
    header = "State of Last Residence,State of Enumeration,Persons"
    lines_df(spark, {"a.csv": [header, *[f"A{i},B{i * i},{i}" for i in range(20_000)]]}).write.parquet(f"{out_dir}/lines")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # the lines are larger, as large tables are by default
    try:
        parsed = cs.parse_lines(spark.read.parquet(f"{out_dir}/lines"))
        plan = parsed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert parsed.where("status is null").count() == 20_000
