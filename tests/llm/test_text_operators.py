"""The text operators against brute force, round trips and held-out labels. All texts are made up."""
import hashlib
import os
import re
from collections import Counter
from math import log

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from odflows.llm import (byte_bpe, contamination, exact_duplicates, language, language_model, near_duplicates, quality,
                         repeated_passages, toxicity, url_filter)

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch maple north ocean plain".split()


def prose(seed, size):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, size)) + "."


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 400)
    return [None, "", " \n\t", "one", "two words", long, long, long.replace(" ", "\n"), long + " and more",
            long.replace("amber", "umber", 1), prose(2, 300) + long[200:900], "éà 日本語 🎉 ½" * 40, "a" * 3000, "a" * 3000,
            prose(3, 3000), *(prose(s, 60) for s in range(4, 24)), "same text", "same  text"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A clashing extra column and ids in no order.
    return spark.createDataFrame([((7 * i) % len(texts) * 3, t, None) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, size string").repartition(3).cache()


@pytest.fixture(scope="module")
def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_exact_duplicates_and_a_second_batch(spark, docs, by_id, none, tmp_path):
    index = exact_duplicates.open_index(spark, str(tmp_path / "index"), 4)
    assert exact_duplicates.find_duplicates(none, index, 4).count() == 0
    groups = {}
    for i, t in by_id.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append(i)
    best = {i: min(g, key=lambda j: (-len(by_id[j]), j)) for g in groups.values() for i in g}
    size = {i: len(g) for g in groups.values() for i in g}
    got = exact_duplicates.find_duplicates(docs, index, 4).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {(i, best[i], size[i], best[i] == i) for i in by_id}
    later = docs.where("doc_id = 0").withColumn("doc_id", F.lit(999).cast("bigint")).unionByName(
        spark.createDataFrame([(1000, "a new text", None)], docs.schema))
    again = {r.doc_id: (r.keep_id, r.kept) for r in exact_duplicates.find_duplicates(later, index, 4).collect()}
    assert again == {999: (best[0], False), 1000: (1000, True)}


def test_repeated_passages(docs, by_id, none):
    assert repeated_passages.repeated_spans(none).count() == 0
    left = docs.select("doc_id", "text").join(repeated_passages.repeated_spans(docs), "doc_id", "left")
    got = {r.doc_id: bytes(r.x.kept) for r in left.select("doc_id", repeated_passages.cut("text", "spans").alias("x")).collect()}
    seen = set()
    for i in sorted(by_id):
        data = by_id[i].encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(own):
            if s in seen:
                gone[k:k + 50] = True
        seen.update(own)
        assert got[i] == np.frombuffer(data, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize(("part", "held"), [(500_000, 10_000), (2_000, 10_000), (2_000, 5)])
def test_repeats_of_a_common_line_and_of_a_very_long_text(spark, monkeypatch, part, held):
    # With small limits, the line's suffixes lie in several partitions and are too many to be held.
    monkeypatch.setattr(repeated_passages, "PART", part)
    monkeypatch.setattr(repeated_passages, "HELD", held)
    # A line on every document, in small batches, so that its suffixes lie on many boundaries; and a text of two slices.
    line, long = prose(70, 30), prose(71, 200_000)
    assert len(long) > repeated_passages.SLICE + 100_000
    texts = [f"{prose(100 + i, 3)} {line} {prose(300 + i, 2)}" for i in range(200)] + [long, "x" + long[repeated_passages.SLICE - 900:repeated_passages.SLICE + 900] + line]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        spans = {r.doc_id: r.spans for r in repeated_passages.repeated_spans(corpus).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    seen = set()
    for i, text in enumerate(texts):
        own = [text[k:k + 50] for k in range(len(text) - 49)]
        want, got = np.zeros(len(text), bool), np.zeros(len(text), bool)
        for k, s in enumerate(own):
            want[k:k + 50] |= s in seen
        for s in spans.get(i, []):
            got[s.start:s.stop] = True
        seen.update(own)
        assert (want == got).all()


def test_texts_are_searched_in_batches_of_bounded_size(monkeypatch):
    monkeypatch.setattr(repeated_passages, "TOGETHER", 100)
    frame = pd.DataFrame({"doc_id": range(7), "text": ["a" * 60, None, "b" * 60, "c" * 250, "", "d" * 30, "e" * 30]})
    batches = list(repeated_passages._batches(frame))
    assert [list(x.doc_id) for x in batches] == [[0, 1, 2], [3], [4, 5], [6]]
    assert not list(repeated_passages._batches(frame[:0]))


def test_neighbouring_repeats_of_a_stretch_go_on_as_one():
    text = prose(73, 20).encode()
    own = pd.DataFrame([(7, 1, 0, 20, text[:69]), (7, 2, 5, 20, text[:69]), (7, 3, 9, 10, text[5:64])],
                       columns=["anchor", "doc_id", "at", "count", "bytes"])
    found = repeated_passages._repeats(own)
    assert found[["doc_id", "at", "count"]].values.tolist() == [[2, 5, 20], [3, 9, 10]]


def test_a_passage_shared_within_a_batch_has_few_spans(spark):
    passage = prose(72, 1000)
    corpus = spark.createDataFrame([(i, f"{i} {passage}") for i in range(40)], "doc_id bigint, text string").coalesce(1)
    spans = {r.doc_id: r.spans for r in repeated_passages.repeated_spans(corpus).collect()}
    assert sorted(spans) == list(range(1, 40))
    # Only the strings at the passage's start, compared with what stands before it, have spans of their own.
    assert all(len(x) <= repeated_passages.SPAN + 1 and max(s.stop for s in x) == len(f"{i} {passage}") for i, x in spans.items())


def test_near_duplicate_groups(docs, by_id, none):
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    prints = {i: near_duplicates.simhash(t) for i, t in by_id.items()}
    assert {r.doc_id: r.fingerprint for r in rows} == prints
    group = {i: i for i in by_id}
    for _ in by_id:
        for i in by_id:
            group[i] = min(group[j] for j in by_id if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == group


def test_every_close_pair_agrees_in_a_part():
    rng = np.random.default_rng(5)
    sample = rng.integers(-2**63, 2**63 - 1, 300)
    for total in (10, 10**6, 10**12):
        parts = near_duplicates.plan_parts(sample, total, 4)
        assert sum(p.threshold + 1 for p in parts) == 5 and sorted(b for p in parts for b in p.bits) == list(range(64))


def _links(found):
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    return sorted(map(tuple, found.collect()))


PARTS = [near_duplicates.Part(tuple(range(32)), 1), near_duplicates.Part(tuple(range(32, 64)), 2)]


def test_probes_for_close_fingerprints_are_not_gathered_in_one_place(spark):
    nodes = spark.createDataFrame([(0, 1), (0b111, 2), (0b11111111, 3), (0b1111 << 40, 4)], "fingerprint bigint, group bigint")
    assert _links(near_duplicates._close_groups(nodes, PARTS, 4)) == [(1, 2), (1, 4)]


def test_blocks_of_fingerprints_are_not_gathered_in_one_place(spark):
    nodes = spark.createDataFrame([(0, 1, 9), (0b111, 2, 1), (0b11111111, 3, 1)], "fingerprint bigint, id bigint, n bigint")
    assert _links(near_duplicates._close_to_commonest(nodes, PARTS, 4)) == [(2, 1)]


def test_contamination(spark, docs, none):
    items = [(1, prose(50, 30)), (2, prose(51, 20)), (3, "tiny item"), (4, None), (5, "")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    assert contamination.find_contamination(none, bench).count() == 0
    assert contamination.find_contamination(docs, bench.limit(0)).count() == 0
    held = spark.createDataFrame([(5000, prose(60, 100) + " " + items[0][1] + " " + prose(61, 10), None),
                                  (5001, items[1][1].upper().replace(" ", "  "), None),
                                  (5002, " ".join(items[0][1].split()[:15]), None), (5003, "a tiny item here", None)], docs.schema)
    got = contamination.find_contamination(docs.unionByName(held), bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(5000, 1, 100), (5001, 2, 0), (5003, 3, 1)}


def test_byte_bpe(docs, by_id, none):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = byte_bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    coder = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.encode(docs, ranks).withColumn("bytes", byte_bpe.decode(F.col("token_ids"), ranks)).collect()
    assert {r.doc_id: list(r.token_ids) for r in got} == {i: coder.encode_ordinary(t) for i, t in by_id.items()}
    assert all(bytes(r.bytes) == by_id[r.doc_id].encode() for r in got)
    assert byte_bpe.encode(none, ranks).count() == 0


def test_byte_bpe_joins_the_first_of_the_lowest_pairs(spark):
    # A vocabulary made up of random strings, so that the same token can come from different neighbours.
    rng = np.random.default_rng(8)
    tokens = dict.fromkeys([bytes([i]) for i in range(256)])
    tokens.update(dict.fromkeys(bytes(rng.choice(list(b"abc"), size)) for size in rng.integers(2, 6, 150)))
    ranks = dict(zip(tokens, rng.permutation(len(tokens)).tolist(), strict=True))
    texts = ["".join(rng.choice(list("abc"), size)) for size in rng.integers(1, 40, 400)]

    def merged(text):
        parts = [text[i:i + 1] for i in range(len(text))]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]:
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[x] for x in parts]

    got = byte_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), ranks).collect()
    assert {r.doc_id: list(r.token_ids) for r in got} == {
        i: [ranks[t.encode()]] if t.encode() in ranks else merged(t.encode()) for i, t in enumerate(texts)}


@pytest.mark.parametrize("chunk", [language_model.CHUNK, 500])
def test_language_model_scores(spark, docs, by_id, none, monkeypatch, chunk):
    monkeypatch.setattr(language_model, "CHUNK", chunk)
    assert language_model.score_texts(none).count() == 0
    # More distinct words than a table of fixed size would keep apart, and a few common ones.
    many = {10_000 + i: " ".join(f"w{j} the" for j in range(i * 1000, i * 1000 + 1000)) for i in range(20)}
    corpus = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(many.items()), "doc_id bigint, text string"))
    words = {i: re.findall(r"[^\W_]+", t.lower()) for i, t in (by_id | many).items()}
    one, two = Counter(), Counter()
    for w in words.values():
        one.update(w)
        two.update(zip(w, w[1:], strict=False))
    total = sum(one.values())

    def check(scored, words):
        got = {r.doc_id: r for r in scored.collect()}
        assert set(got) == set(words)
        for i, w in words.items():
            expected = sum(log(max(1, one[x]) / total) for x in w[:1]) + sum(
                log(two[a, b] / one[a]) if two[a, b] else log(0.4 * max(1, one[b]) / total) for a, b in zip(w, w[1:], strict=False))
            assert got[i].n_words == len(w) and got[i].log_score == pytest.approx(expected, abs=1e-9 * max(1, len(w)))
            assert got[i].mean_log_score == (pytest.approx(expected / len(w)) if w else None)

    check(language_model.score_texts(corpus), words)
    # Words and pairs that the corpus lacks.
    new = {1: "amber the unheard", 2: "unheard amber", 3: "w5 the w6 w5", 4: None}
    check(language_model.score_texts(spark.createDataFrame(list(new.items()), "doc_id bigint, text string"), corpus),
          {i: (t or "").split() for i, t in new.items()})


def test_url_filter(spark):
    urls = ["https://WWW.Good.Org/a?b", "http://bad.org/x/1", "http://sub.bad.org/x", "http://notbad.org/x", "no url", None, "",
            "https://m.listed.net/page/?q=1#top", "https://listed.net/other", "ftp://listed.net/page"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = spark.createDataFrame([("listed.net/page",), ("listed.net/page",), (None,)], "url string")
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x")]
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert got == {0: ("www.good.org", "org/", "allow"), 1: ("bad.org", "bad.org/x", "block"), 2: ("sub.bad.org", "bad.org/x", "block"),
                   3: ("notbad.org", "org/", "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
                   7: ("m.listed.net", None, "block"), 8: ("listed.net", None, "allow"), 9: ("listed.net", None, "block")}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {t: spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels")}


def test_held_out_quality_and_toxicity(tables, docs):
    known, test = (tables["labels"].where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0),
                   tables["documents"].join(tables["labels"], "doc_id")
                   .where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0))
    model = quality.fit_quality(tables["documents"], known.select("doc_id", F.col("quality").alias("label")))
    right = test.select(((quality.quality_score(model, F.col("text")) >= 0.3).cast("int") == F.col("quality")).cast("int"))
    assert np.mean([r[0] for r in right.collect()]) > 0.93
    chain = toxicity.fit_toxicity(tables["documents"], known.select("doc_id", "toxic"), ["toxic"])
    flagged = test.select("toxic", (toxicity.toxicity_scores(chain, F.col("text"))["toxic"] >= 0.5).alias("f")).collect()
    assert sum(r.f for r in flagged if r.toxic == 0) <= 1 and sum(r.f for r in flagged if r.toxic) > 0
    assert docs.select(quality.quality_score(model, F.col("text")).alias("s")).where("s between 0 and 1").count() == docs.count()
    assert quality.fit_quality(tables["documents"], known.limit(0).select("doc_id", F.col("quality").alias("label"))) \
        .predict(np.zeros((1, len(quality.STATISTICS))))[0] == 0.5


def test_held_out_and_mixed_languages(spark, tables):
    model = language.language_model_of(tables["documents"], 200)
    test = tables["documents"].where("pmod(crc32(cast(doc_id as string)), 4) = 2 and lang is not null")
    found = test.select("lang", language.identify(model, F.col("text"))["lang"].alias("found")).collect()
    assert np.mean([r.lang == r.found for r in found]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ ² --",)], "text string")
    assert [tuple(r[0]) for r in odd.select(language.identify(model, F.col("text"))).collect()] == [("und", 0.0)] * 3
    # Words of one text may be in several languages.
    halves = [" ".join(r.text.split()[:30]) for r in test.where("lang = 'en'").limit(1).collect()
              + test.where("lang = 'fr'").limit(1).collect()]
    words = [language.words_of(h) for h in halves]
    labels = model.label_words([words[0] + words[1]]).argmax(axis=1)
    assert np.mean(labels[:len(words[0])] == model.languages.index("en")) > 0.8
    assert np.mean(labels[len(words[0]):] == model.languages.index("fr")) > 0.8


def test_a_corpus_without_languages_keeps_its_documents(spark, docs, by_id):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert {r.doc_id for r in kept.collect()} == {i for i, t in by_id.items() if any(map(str.isalpha, t))}
    assert kept.columns == unlabelled.columns


def test_later_toxicity_categories_see_earlier_ones():
    # The second category has no weight on words: it follows the first alone.
    chain = toxicity.ToxicityChain(["insult", "toxic"], {"oaf": 0}, [np.array([4.0, -2.0]), np.array([0.0, 6.0, -3.0])])

    def p(x):
        return 1 / (1 + np.exp(-x))
    got = chain.predict(["You OAF, you oaf!", "a loaf", None, ""])
    assert got == pytest.approx(np.array([[p(2), p(6 * p(2) - 3)]] + [[p(-2), p(6 * p(-2) - 3)]] * 3))
