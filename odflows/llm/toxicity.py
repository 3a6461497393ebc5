"""Predict toxicity categories with a chain of linear classifiers over the words of a text.

The categories are predicted in order. Each model after the first also sees the
probabilities of the categories before it; in training these come from models
that have not seen the row (out-of-fold predictions), as they will in use.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.llm.samples import hashed_sample, texts_of
from odflows.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass(frozen=True)
class ToxicityChain:
    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]  # one per category: a weight per word, per earlier category, and the constant

    def predict(self, texts: pd.Series) -> np.ndarray:
        """Rows x categories. A text without known words gets the constant's probability."""
        found = [[self.words[w] for w in words_of(x) & self.words.keys()] for x in texts]
        rows, cols = _pairs(found)
        earlier = np.zeros((len(found), 0))
        for weights in self.weights:
            earlier = np.column_stack([earlier, _probability(weights, rows, cols, earlier)])
        return earlier


def _pairs(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return rows, np.array([c for x in found for c in x], dtype=np.int64)


def _probability(weights: np.ndarray, rows: np.ndarray, cols: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    dense = len(weights) - 1 - earlier.shape[1]
    margin = np.bincount(rows, weights[cols], len(earlier)) + earlier @ weights[dense:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _fit_linear(rows: np.ndarray, cols: np.ndarray, size: int, earlier: np.ndarray, label: np.ndarray,
                steps: int = 150, ridge: float = 0.02) -> np.ndarray:
    """Logistic regression by gradient steps scaled per weight."""
    weights, seen = np.zeros(size + earlier.shape[1] + 1), 1e-8
    for _ in range(steps):
        error = _probability(weights, rows, cols, earlier) - label
        slope = np.concatenate([np.bincount(cols, error[rows], size), earlier.T @ error, [error.sum()]])
        slope[:-1] += ridge * weights[:-1]
        seen = seen + slope ** 2
        weights -= slope / np.sqrt(seen)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = 20_000,
                 max_words: int = 2_000, folds: int = 5) -> ToxicityChain:
    """Fit to labelled documents (`labels`: doc_id and one 0/1 column per category).

    At most `max_rows` labelled rows are used, chosen by a hash of doc_id, and the
    `max_words` words most typical of a category. Null labels count as 0. Without
    labelled rows every probability is one half.
    """
    known = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(c, F.lit(0)).cast("double")).alias(c) for c in categories])
    sample = hashed_sample(known, "doc_id", max_rows)
    find_all = F.pandas_udf(lambda x: x.map(lambda t: sorted(words_of(t))), T.ArrayType(T.StringType()))
    texts = texts_of(docs, sample)
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    share = {c: min(max((totals[c] or 0) / max(1, totals["n"]), 1e-6), 1 - 1e-6) for c in categories}
    surprise = [(F.sum(c) - F.count("*") * share[c]) / F.sqrt(F.count("*") * F.lit(share[c] * (1 - share[c])))
                for c in categories]
    typical = (texts.select(*categories, F.explode(find_all("text")).alias("word")).groupBy("word")
               .agg(F.greatest(*surprise, F.lit(0.0)).alias("surprise"), F.count("*").alias("n"))
               .where("n >= 3 and surprise > 3").orderBy(F.desc("surprise"), "word").limit(max_words))
    words = {r.word: i for i, r in enumerate(typical.collect())}
    known_words = F.pandas_udf(lambda x: x.map(lambda t: sorted(words[w] for w in words_of(t) & words.keys())),
                               T.ArrayType(T.IntegerType()))
    rows = texts.select("doc_id", *categories, known_words("text").alias("found")).toPandas().sort_values("doc_id")
    r, c = _pairs([list(x) for x in rows.found])
    fold = np.arange(len(rows)) % folds
    earlier, weights = np.zeros((len(rows), 0)), []
    for category in categories:
        label = rows[category].to_numpy(dtype=np.float64)
        weights.append(_fit_linear(r, c, len(words), earlier, label))
        unseen = np.zeros(len(rows))
        for k in range(folds):
            inside = fold != k
            position = np.cumsum(inside) - 1
            pair = inside[r]
            part = _fit_linear(position[r[pair]], c[pair], len(words), earlier[inside], label[inside])
            unseen[~inside] = _probability(part, r, c, earlier)[~inside]
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(categories, words, weights)


def toxicity_scores(model: ToxicityChain, text: Column) -> Column:
    """A struct with the probability of each category; null counts as an empty text."""
    @F.pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in model.categories]))
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.predict(texts), columns=model.categories)
    return score(text)


def flag_toxic(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every document with its toxicity probabilities and whether it counts as toxic.

    Two categories are learned from the labels: toxic text that is also of low quality, and
    then toxic text of any kind, for which the probability of the first is an input.
    One row per document; an empty table gives no rows.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    known = labels.where("toxic is not null").select(
        "doc_id", "toxic", ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int").alias("toxic_junk"))
    model = fit_toxicity(docs, known, ["toxic_junk", "toxic"])
    return (docs.select("doc_id", toxicity_scores(model, F.col("text")).alias("p"))
            .select("doc_id", (F.col("p.toxic") >= threshold).alias("toxic"), F.col("p.toxic").alias("toxic_score"),
                    F.col("p.toxic_junk").alias("toxic_junk_score")))
