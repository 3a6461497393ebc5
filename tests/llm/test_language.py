"""Language labels against a sum over all label paths, and features of whole words. All texts are made up."""
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from odflows.llm import language


@pytest.mark.parametrize("stretch", [1, 2, 3, 64])
def test_word_labels_equal_the_sum_over_all_paths(monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH", stretch)
    rng = np.random.default_rng(5)
    lengths = np.array([7, 0, 1, 3, 6, 0])
    scores, change = rng.normal(0, 2, (lengths.sum(), 3)), rng.normal(0, 1, (3, 3))
    want, pairs, start = np.zeros_like(scores), np.zeros((3, 3)), 0
    for size in lengths[lengths > 0]:
        paths = np.array(list(product(range(3), repeat=int(size))))
        weight = np.exp(scores[start + np.arange(size), paths].sum(axis=1) + change[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        for i in range(size):
            want[start + i] = np.bincount(paths[:, i], weight, 3)
            if i:
                np.add.at(pairs, (paths[:, i - 1], paths[:, i]), weight)
        start += size
    found, found_pairs = language._marginals(scores, lengths, change)
    assert np.allclose(found, want, atol=1e-12) and np.allclose(found_pairs, pairs, atol=1e-12)


def test_every_letter_of_a_word_counts():
    slots, owners = language._features(["ab", "x" * 500 + "qzj", "é"])
    assert np.bincount(owners).tolist() == [1 + 2 + 2 + 2, 1 + 3 + 3 + 503, 1 + 1 + 1 + 1]
    other, number = language._features(["x" * 500 + "qzk"])
    assert set(slots[owners == 1]) != set(other) and set(language._features(["é"])[0]) == set(slots[owners == 2])


def test_a_language_without_spaces_is_recognised(spark):
    rng = np.random.default_rng(1)

    def sentence(letters, size):
        # Every sentence starts alike, so that only what follows tells the languages apart.
        return "abcdefghijklmnop" + "".join(rng.choice(list(letters), size))
    rows = [(i, sentence("かきくけこ" if i % 2 else "さしすせそ", 60), "odd" if i % 2 else "even") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_language_model(docs, docs.where("doc_id < 60").select("doc_id", "lang"))
    found = docs.where("doc_id >= 60").select("lang", language.identify(model, F.col("text"))["lang"].alias("found"))
    assert found.where("lang = found").count() == 20
    # A long text is judged whole, not by how it begins.
    long = spark.createDataFrame([(" ".join(["かきくけこ"] * 20_000 + ["さしすせそ"] * 30_000),)], "text string")
    assert long.select(language.identify(model, F.col("text"))["lang"]).first()[0] == "even"


def test_few_texts_are_labelled_at_a_time():
    texts = ["made up words " * 10_000] * 20
    groups = list(language._pieces(texts))
    assert [i for rows, _ in groups for i in rows] == list(range(20))
    assert max(sum(len(texts[i]) for i in rows) for rows, _ in groups) < 1_200_000
