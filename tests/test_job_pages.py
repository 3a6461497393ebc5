import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from odflows.sources import job_pages as jp
from tests.conftest import rows, srt

T0 = datetime(2026, 1, 1, 20, 0, tzinfo=timezone.utc)
SCHEMA = ("fetch_id bigint, crawl_id bigint, state string, page int, status int, body string, "
          "requested_at timestamp, received_at timestamp")


def body(n, start=0):
    return json.dumps({"results": [{"id": str(start + i), "title": f"T{start + i}"} for i in range(n)]})


def page(fid, crawl, state, pg, status=200, text=None, late=0):
    at = T0 + timedelta(minutes=fid)
    return (fid, crawl, state, pg, status, text, at, at + timedelta(seconds=2 + late))


def pages_df(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_page_cutoff_rules(spark):
    data = [
        # crawl 1: 50, 3, 0, 50 rows: the short page does not stop, the empty one does
        page(1, 1, "A", 1, text=body(50)), page(2, 1, "A", 2, text=body(3)),
        page(3, 1, "A", 3, text=body(0)), page(4, 1, "A", 4, text=body(50)),
        # crawl 2: good, failed, good: only the first page
        page(5, 2, "B", 1, text=body(2)), page(6, 2, "B", 2, status=500, text="<html>error</html>"),
        page(7, 2, "B", 3, text=body(2)),
        # crawl 3: page 2 missing stops it; page 6 is above the cap
        page(8, 3, "C", 1, text=body(1)), page(9, 3, "C", 3, text=body(1)), page(10, 3, "C", 6, text=body(1)),
        # crawl 4: timeouts and unparsable bodies, and a redelivered copy
        page(11, 4, "D", 1, status=None, text=None),
        page(12, 5, "E", 1, text=body(4)), page(12, 5, "E", 1, text=body(4)),
        page(13, 5, "E", 2, text='{"results": [{"id": 1'),
        page(14, 6, "F", 1, text='{"count": 0}'), page(15, 6, "F", 2, text=body(1)),
        # two rows with the same page number are judged separately
        page(16, 7, "G", 1, text=body(1)), page(17, 7, "G", 1, text=body(0)),
    ]
    df = pages_df(spark, data)
    kept = rows(jp.page_cutoff(df), "fetch_id", "n_results")
    assert kept == srt([(1, 50), (2, 3), (5, 2), (8, 1), (12, 4)])
    assert jp.ingest_listings(df).count() == 60
    reasons = dict(rows(jp.bad_page_quarantine(df), "fetch_id", "reason"))
    assert reasons == {3: "empty", 6: "http_error", 11: "request_error", 13: "unparsable",
                       14: "no_results", 17: "empty"}
    stops = {r["crawl_id"]: (r["stop_page"], r["stop_reason"], r["landed"], r["kept"])
             for r in jp.crawl_stop_report(df).collect()}
    assert stops[1] == (3, "empty", 4, 2)
    assert stops[3] == (2, "missing", 3, 1)
    assert stops[5] == (2, "unparsable", 2, 1)
    assert stops[7] == (1, "empty", 2, 0)
    health = {r["state"]: r for r in jp.page_fetch_health(df).collect()}
    assert health["E"]["requests"] == 2 and health["E"]["kept_listings"] == 4
    assert health["B"]["failed"] == 1 and health["D"]["failed"] == 1


def test_flatten_defaults_and_nulls(spark):
    items = [{}, {"title": None, "category": {"label": None}}, {"category": None, "company": None},
             {"title": " Nurse ", "company": {"display_name": "Acme &amp; Co"}, "category": {"tag": "x"},
              "salary_min": "450000", "salary_max": 12.5, "id": 77, "redirect_url": "u",
              "location": {"display_name": "Café"}},
             {"salary_min": None, "salary_max": "n/a"}]
    df = pages_df(spark, [page(1, 1, "S", 1, status=503, text=json.dumps({"results": items}))])
    got = {r["pos"]: r for r in jp.flatten_listings(df).collect()}
    assert (got[0]["title"], got[0]["company"], got[0]["category"], got[0]["salary_min"]) == ("", "", "Other", 0.0)
    assert got[0]["listing_id"] is None and got[0]["url"] == "" and got[0]["created"] == ""
    assert got[1]["title"] is None and got[1]["category"] is None
    assert got[2]["category"] == "Other" and got[2]["company"] == ""
    assert (got[3]["title"], got[3]["company"], got[3]["category"]) == (" Nurse ", "Acme &amp; Co", "Other")
    assert (got[3]["salary_min"], got[3]["salary_max"], got[3]["listing_id"]) == (450000.0, 12.5, "77")
    assert got[3]["location"] == "Café" and got[3]["state"] == "S"
    assert got[4]["salary_min"] is None and got[4]["salary_max"] is None
    # The failed status does not matter to flattening, but the paging rule drops the page.
    assert jp.ingest_listings(df).count() == 0


def test_late_pages(spark):
    df = pages_df(spark, [page(1, 1, "A", 1, text=body(1), late=3598), page(2, 1, "A", 2, text=body(1), late=7200),
                          page(2, 1, "A", 2, text=body(1), late=7200)])
    r = jp.late_page_report(df).collect()
    assert len(r) == 1 and (r[0]["pages"], r[0]["late_pages"], r[0]["max_delay_s"]) == (2, 1, 7202)
    assert str(r[0]["day"]) == "2026-01-02"  # 20:00 UTC is already the next day at +05:30


def test_hot_redelivered_page_counts_once(spark):
    # One page landed 600 times across many input partitions, beside ordinary crawls.
    hot = [page(1, 1, "A", 1, text=body(5))] * 600
    other = [page(2, 1, "A", 2, text=body(3)), page(3, 2, "B", 1, text=body(2)),
             page(4, 2, "B", 2, status=404, text=None), page(4, 2, "B", 2, status=404, text=None)]
    df = pages_df(spark, hot + other).repartition(12)
    listings = jp.ingest_listings(df)
    assert listings.count() == 10
    assert listings.select("fetch_id", "pos").distinct().count() == 10
    assert rows(jp.bad_page_quarantine(df), "fetch_id", "reason") == [(4, "http_error")]
    assert rows(jp.page_cutoff(df), "fetch_id") == srt([(1,), (2,), (3,)])


def test_stored_parse_gives_the_same_listings_and_quarantine(spark, out_dir):
    data = [page(1, 1, "A", 1, text=body(5))] * 200 + [
        page(2, 1, "A", 2, text=body(3)), page(3, 1, "A", 3, text=body(0)), page(4, 1, "A", 4, text=body(2)),
        page(5, 2, "B", 1, status=None), page(6, 2, "B", 2, text=body(1)),
        page(7, 3, "C", 1, text='{"results": [{"title": null}, {}, 7]}'), page(8, 3, "C", 2, text="[1]"),
        page(9, 4, "D", 1, status=500, text=body(2)), page(10, 5, "E", 1, text=body(1)), page(10, 5, "E", 1, text=body(1)),
        page(11, 5, "E", 3, text=body(4))]
    df = pages_df(spark, data).repartition(7)
    parsed = jp.parse_pages(df, out_dir + "/parsed")
    assert rows(jp.parsed_listings(parsed)) == rows(jp.ingest_listings_detailed(df))
    assert jp.parsed_listings(parsed).count() == 5 + 3 + 3 + 1
    assert rows(jp.bad_pages(jp.parsed_verdicts(parsed))) == rows(jp.bad_page_quarantine(df))
    none = jp.parse_pages(df.limit(0), out_dir + "/none")
    assert jp.parsed_listings(none).count() == 0 and jp.parsed_verdicts(none).count() == 0
