"""Inputs and interruptions that jobs must survive without losing or changing rows."""
import math
import os
import time
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from odflows.functions.csvtext import split_fields
from odflows.functions.jsontext import json_object
from odflows.operators import models
from odflows.operators.ordering import with_position
from odflows.sources import fetch
from odflows.sources import job_pages as jp
from odflows.streaming.listings_stream import incremental_listing_ingest
from tests.conftest import rows


def test_positions_of_many_rows_with_other_columns(spark):
    n = 200_000
    df = spark.range(n, numPartitions=7).select(
        F.xxhash64("id").alias("key"), F.concat(F.lit("text of row "), "id").alias("note"), "id")
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        ranked = with_position(df, [F.col("key").desc()])
        got = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(got) == (n, n, 1, n)
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_long_quoted_field(spark):
    text = "x" * 100_000
    line = f'a,"{text}""{text}",b'
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] \
        == ["a", f'{text}"{text}', "b"]


def test_text_around_a_json_object_is_no_object(spark):
    texts = ['{"a": 1}', ' {"a": {}} \n', '{"a": 1} x', '{"a": 1}, {"b": 2}', '[{"a": 1}]', '{"a": 1', "", None,
             '{"a": [1]}][{"b": 2}', '{"a": 1}, 0][{}', '{"a": NaN}']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(json_object(F.col("t")).isNotNull()).collect()] \
        == [True, True] + [False] * 9


def test_the_last_of_repeated_names_counts(spark):
    body = '{"results": [{"id": 1}], "results": [{"id": 2, "title": "a", "title": "b"}]}'
    pages = spark.createDataFrame([(1, 1, "A", 1, 200, body)], "fetch_id bigint, crawl_id bigint, state string, page int, status int, "
                                  "body string").withColumns({c: F.current_timestamp() for c in ("requested_at", "received_at")})
    assert jp.page_cutoff(pages).first()["n_results"] == 1
    assert [tuple(r) for r in jp.ingest_listings(pages).select("listing_id", "title").collect()] == [("2", "b")]


def test_pages_that_arrive_late_for_an_old_month_are_ingested(spark, data_root, out_dir):
    pages = spark.read.parquet(f"{data_root}/sf0.001/job_pages.parquet")
    for share in (2, 4, 6):  # each run sees more pages, of every month
        seen = pages.where(F.pmod("fetch_id", F.lit(6)) < share)
        table = incremental_listing_ingest(spark, seen, f"{out_dir}/state", f"{out_dir}/table")
        assert rows(table, "fetch_id", "pos", "title") == rows(jp.ingest_listings(seen), "fetch_id", "pos", "title")


def test_only_crawls_that_have_not_landed_are_requested_again(spark, out_dir):
    asked, broken = os.path.join(out_dir, "asked"), os.path.join(out_dir, "broken")
    open(broken, "w").close()

    def transport(state, page):
        if state == "r7" and os.path.exists(broken):
            time.sleep(5)  # the other crawls land meanwhile
            raise RuntimeError("the service went away")
        with open(asked, "a") as log:
            log.write(f"{state}\n")
        return (200, '{"results": [{"id": "1"}]}') if page < 3 else (200, '{"results": [NaN]}')

    crawls = spark.createDataFrame([(i, f"r{i}") for i in range(12)], "crawl_id bigint, state string")  # made-up names

    def land():
        return fetch.land_crawls(crawls, lambda missing: fetch.fetch_crawls(missing, transport), os.path.join(out_dir, "landed"))
    with pytest.raises(PySparkException):
        land()
    landed = {r[0] for r in fetch.landed_pages(spark, os.path.join(out_dir, "landed")).select("state").distinct().collect()}
    assert landed and "r7" not in landed
    os.remove(broken)
    os.rename(asked, asked + "-before")
    assert sorted((r["state"], r["page"]) for r in land().collect()) == sorted((f"r{i}", p) for i in range(12) for p in (1, 2, 3))
    assert set(open(asked).read().split()) == {f"r{i}" for i in range(12)} - landed
    os.remove(asked)
    assert land().count() == 36 and not os.path.exists(asked)


def test_categories_equal_naive_bayes_over_all_of_them(spark):
    # Made-up listings: one large category of many words, one small category.
    data = [(i, 0, f"word{i % 40} word{i % 7}", "firm", "BIG") for i in range(80)] + [(100, 0, "cook", "cafe", "SMALL")]
    todo = [(200, 0, "cook word1", "none", "Other"), (201, 0, "zzz", "yyy", "Other"), (202, 0, None, None, "Other")]
    schema = "fetch_id bigint, pos int, title string, company string, category string"
    labelled, asked = spark.createDataFrame(data, schema), spark.createDataFrame(todo, schema)
    got = {r["fetch_id"]: r for r in models.predict_category(
        models.train_category_model(labelled), asked, ["fetch_id", "pos"]).collect()}
    token_rows = defaultdict(list)
    for r in models._tokens(labelled.unionByName(asked)).collect():
        token_rows[r["fetch_id"]].append(r["token"])
    docs, tokens = Counter(), defaultdict(Counter)
    for i, _, _, _, category in data:
        docs[category] += 1
        tokens[category].update(token_rows[i])
    words = len({t for c in tokens.values() for t in c})
    for i, *_ in todo:
        score = {c: math.log(docs[c] / len(data)) + sum(
            math.log((tokens[c][t] + 1) / (sum(tokens[c].values()) + words)) for t in token_rows[i]) for c in docs}
        best = max(sorted(score), key=score.get)
        assert got[i]["predicted_category"] == best
        assert abs(got[i]["posterior"] - 1 / sum(math.exp(s - score[best]) for s in score.values())) < 1e-9


def test_reposted_advertisements(spark):
    from odflows.operators.listings import repost_map
    data = [("b", "A", " Cook  chef", "Cafe", 2), ("a", "A", "cook CHEF ", "cafe", 2), ("c", "A", "Cook chef", "Cafe", 3),
            ("d", "B", "Cook chef", "Cafe", 1), ("e", "A", " ", "Cafe", 1), ("f", "A", " ", "Cafe", 1), ("g", "A", None, "Cafe", 1)]
    df = spark.createDataFrame(data, "listing_id string, state string, title string, company string, first_seen int")
    assert {tuple(r) for r in repost_map(df).collect()} == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1),
                                                           ("e", "e", 1), ("f", "f", 1), ("g", "g", 1)}
