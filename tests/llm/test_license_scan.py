"""License notices against a plain search. All texts are made up for the tests."""
import re

import pytest
from pyspark.sql import functions as F

from odflows.llm import license_scan
from odflows.llm.license_scan import TEMPLATES, find_licenses

MIT = next(t.text for t in TEMPLATES if t.label == "mit" and not t.name)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    filler = " ".join(f"word{i}" for i in range(50))
    return {1: None, 2: "", 3: " \n--", 4: "MIT License", 5: "mit", 6: "license mit license MIT-licensed mit\nLICENSE mit license",
            7: f"{filler} {MIT} {filler}", 8: f"{filler} {MIT.replace('obtaining a copy', 'obtaining one more copy')} end",
            9: f"{MIT} {filler} {MIT}", 10: MIT.replace("free", "paid").replace("person", "robot").replace("files", "tapes"),
            11: "GNU General Public License; the General Public; Public License; Général Public License", 12: "mit License é mit K license",
            13: "Apache License " * 20_000 + filler, 14: "Released under CC BY-NC 4.0", 15: "It is licensed under CC BY-NC 4.0."}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in texts.items()] + [(4, "MIT License", "x"), (4, "another text", "x"), (None, "the mit license", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string").repartition(3)


def places(text):
    """Where the names of licenses stand, found word by word."""
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    names = [(t.label, t.text.lower().split()) for t in TEMPLATES if t.name]
    return len(words), {(label, i) for label, name in names for i in range(len(words)) if words[i:i + len(name)] == name}


def test_names_are_found_at_every_place(docs):
    found = find_licenses(docs).collect()
    got = sorted((r.doc_id or 0, r.n_words, sorted((n.label, n.start) for n in r.notices if n.name)) for r in found)
    assert got == sorted((r.doc_id or 0, places(r.text)[0], sorted(places(r.text)[1])) for r in docs.collect())


def test_notices_survive_small_changes(docs):
    got = {r.doc_id: [(n.label, n.start) for n in r.notices if not n.name] for r in find_licenses(docs.where("doc_id > 6")).collect()}
    assert got[7] == [("mit", 50)] and got[8] == [("mit", 50)] and sorted(got[9]) == [("mit", 0), ("mit", 50 + len(WORD.findall(MIT)))]
    assert got[10] == [] and got[14] == [] and got[15] == [("cc-by-nc", 2)]


def test_blocks_do_not_change_the_result(docs, monkeypatch):
    whole = license_scan._all_runs
    monkeypatch.setattr(license_scan, "BLOCK", 10)
    batches = docs.select("doc_id", "text").toArrow().to_batches()
    small = [b.to_pydict() for b in whole(iter(batches))]
    monkeypatch.setattr(license_scan, "BLOCK", 10**9)
    large = [b.to_pydict() for b in whole(iter(batches))]

    def within(parts):
        lengths = {r.doc_id: places(r.text)[0] for r in docs.where("doc_id != 4").collect()}
        return sorted((i, a, r) for p in parts for i, a, r in zip(p["doc_id"], p["at"], p["run"], strict=True) if a < lengths.get(i, 0))
    assert within(small) == within(large)


def test_scan_of_a_table(spark, docs, tmp_path):
    docs.where("doc_id is not null").write.parquet(str(tmp_path / "documents.parquet"))
    rows = license_scan.scan_licenses(spark, str(tmp_path)).collect()
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in rows if r.doc_id != 4}
    assert got[1] == got[2] == got[3] == (0, None, None, "", "", 0.0)
    assert got[6] == (3, 1, 7, "mit", "mit", 1.0) and got[13] == (20_000, 0, 39_998, "apache", "apache", 1.0)
    assert got[15] == (0, None, None, "", "cc-by-nc", 1.0)
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert license_scan.scan_licenses(spark, str(tmp_path / "none")).count() == 0
    assert find_licenses(docs.where(F.col("doc_id") == 1)).first().n_words == 0
