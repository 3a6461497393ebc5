import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from odflows.functions.clock import as_of_literal
from odflows.operators import publish as pb
from odflows.operators.report import region_reports
from odflows.sources.reports import report_scan
from tests.conftest import rows

START, END = pb.START_MARKER, pb.END_MARKER


def test_refresh_stamp(spark):
    df = spark.createDataFrame([(1,)], "x int").select(
        as_of_literal(datetime(2026, 8, 22, 20, 46, tzinfo=timezone.utc)).alias("as_of"))
    r = pb.refresh_stamp(df).first()
    assert (r["stamp"], r["badge_date"]) == ("23 Aug 2026, 02:16 IST", "23 Aug 2026")


def pages(spark):
    data = [
        (1, "u1", f"<script>a\n{START}\nold\n{END}\nb {START}x{END}</script>"),  # two blocks
        (2, "u2", "<script>const REGION_COORDS = 1; const REGION_COORDS = 2;</script>"),  # anchor twice
        (3, "u3", "<script>x</script><script>y</script>"),  # two scripts
        (4, "u4", f"<script>{START} no end</script>"),  # start marker only
        (5, "u5", "<p>no script</p>"),
    ]
    return spark.createDataFrame(data, "page_id bigint, url string, html string")


BLOCK = f"{START}\nconst V = '$1 \\\\ back';\n{END}"


def test_upsert_block_variants_and_idempotence(spark):
    block = F.lit(BLOCK)
    once = pb.upsert_block(pages(spark), block)
    got = {r["page_id"]: (r["html"], r["action"]) for r in once.collect()}
    assert got[1] == (f"<script>a\n{BLOCK}\nb {BLOCK}</script>", "replaced")
    assert got[2] == ("<script>\n" + BLOCK + "\n\nconst REGION_COORDS = 1; const REGION_COORDS = 2;</script>", "anchor")
    assert got[3] == ("<script>x\n" + BLOCK + "\n\n</script><script>y</script>", "script")
    assert got[4] == (f"<script>{START} no end</script>", "unchanged")
    assert got[5] == ("<p>no script</p>", "unchanged")
    twice = pb.upsert_block(once.select("page_id", "url", "html"), block)
    assert rows(twice, "page_id", "html") == rows(once, "page_id", "html")


def test_rewrite_badge(spark):
    df = spark.createDataFrame([(1, "Sample figures 2021 | Live · Updated 04 May 2026 | Live · Updated 4 May 2026"),
                                (2, "Live · Updated ٠٤ Mäy ٢٠٢٦ and $1")], "page_id bigint, html string")
    out = pb.rewrite_badge(df, F.lit("23 Aug 2026"))
    got = {r["page_id"]: (r["html"], r["replaced"]) for r in out.collect()}
    assert got[1] == ("Live · Updated 23 Aug 2026 | Live · Updated 23 Aug 2026 | Live · Updated 4 May 2026", 2)
    assert got[2] == ("Live · Updated 23 Aug 2026 and $1", 1)
    again = {r["page_id"]: r["html"] for r in pb.rewrite_badge(out.select("page_id", "html"), F.lit("23 Aug 2026"))
             .collect()}
    assert again == {k: v[0] for k, v in got.items()}


def test_report_scan_defaults_and_block(spark):
    docs = [
        (1, "2026-01-01T00:00:00", json.dumps({
            "summary": {"total_job_openings": 5},
            "migration_flows": [{"origin": "A", "destination": "B", "migrants": 3}],
            "job_openings_by_state": [{"state": "A", "category": "IT", "count": 2}, {"category": "X"},
                                      {"state": "A", "count": 4}, {"state": "B</script>", "count": 1}]})),
        (2, "2026-01-02T00:00:00", '{"summary": '),
        (3, "2026-01-03T00:00:00", "{}"),
    ]
    df = spark.createDataFrame(docs, "report_id bigint, generated_at string, doc string")
    scanned = {r["report_id"]: r for r in report_scan(df).collect()}
    assert set(scanned) == {1, 3}
    r1 = scanned[1]
    assert (r1["total_job_openings"], r1["total_migration_routes"]) == (5, 0)
    assert r1["flows"][0]["migrants"] == 3.0 and r1["flows"][0]["volume_category"] is None
    assert [(c["state"], c["category"], c["count"]) for c in r1["categories"]] == [
        ("A", "IT", 2), ("", "X", 0), ("A", None, 4), ("B</script>", None, 1)]
    assert scanned[3]["flows"] == [] and scanned[3]["categories"] == []
    blocks = {r["report_id"]: r["block"] for r in pb.render_data_block(report_scan(df)).collect()}
    lines = blocks[1].split("\n")
    assert lines[0] == START and lines[-1] == END
    assert lines[1] == "// Last refreshed: 23 Aug 2026, 02:16 IST"
    hot = json.loads(lines[4][len("const LIVE_JOB_HOTSPOTS = "):-1].replace("<\\/", "</"))
    assert hot == {"A": 6, "": 0, "B</script>": 1}
    assert "</script>" not in blocks[1]
    assert json.loads(lines[2][len("const LIVE_SUMMARY = "):-1])["total_job_openings"] == 5


def test_region_pages_hold_only_their_region(spark):
    flows = spark.createDataFrame(
        [("A", "B", 5.0, 2, 1, 1.67, "low"), ("A", "A", 9.0, 1, 1, 4.5, "low"), ("C", "B", 7.0, 2, 0, 2.33, "low")],
        "origin string, destination string, migrants double, dest_job_openings bigint, origin_job_openings bigint, "
        "migration_pressure double, volume_category string")
    listings = spark.createDataFrame([("A", "IT"), ("B", "Law"), ("B", None)], "state string, category string")
    regions = spark.createDataFrame([("A",), ("B",), ("D",)], "state string")
    html = "<title>{}</title>\n<script>const REGION_COORDS = 1;</script>"
    data = spark.createDataFrame([(i, "u", html.format(t)) for i, t in enumerate(["A", "B", "D", "C", " A"])] + [(9, "u", "<p>")],
                                 "page_id bigint, url string, html string")

    def publish(routes):
        got = pb.publish_region_pages(data, region_reports(regions, routes, listings))
        return {r["page_id"]: r for r in got.collect()}

    def constant(page, name):
        return json.loads(page["html"].split(f"const {name} = ")[1].split(";\n")[0])
    got = publish(flows)
    assert [(r["state"], r["routes"], r["listings"], r["action"]) for _, r in sorted(got.items())] == [
        ("A", 2, 1, "anchor"), ("B", 2, 2, "anchor"), ("D", 0, 0, "anchor")] + [(None, None, None, "no_region")] * 3
    assert got[3]["html"] == html.format("C") and got[3]["last_updated"] is None
    assert [(f["origin"], f["migrants"]) for f in constant(got[0], "LIVE_MIGRATION_FLOWS")] == [("A", 9.0), ("A", 5.0)]
    assert constant(got[1], "LIVE_JOB_HOTSPOTS") == {"B": 1} and constant(got[2], "LIVE_MIGRATION_FLOWS") == []
    assert constant(got[1], "LIVE_SUMMARY") == {"total_job_openings": 2, "total_migration_routes": 2, "total_migrants": 12,
                                                "states_covered": 1}
    # A change between other regions leaves this region's page as it is.
    assert publish(flows.where("origin != 'C'"))[0] == got[0]
