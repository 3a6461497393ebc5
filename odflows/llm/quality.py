"""Score documents for quality with gradient-boosted trees over statistics of their text.

The statistics describe form, not meaning: shares of character classes, lengths
of words and lines, and repetition. They are computed over the whole text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.llm import boosted_trees
from odflows.llm.samples import fold_of, hashed_sample, texts_of
from odflows.sources.tables import read_table

#: Byte classes whose shares of the text are statistics.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\n\r\x0b\x0c",
    "newline": b"\n",
    "stop": b".,;:",
    "shout": b"!?",
    "bar": b"|",
    "symbol": b"#$%&*+=<>^~@\\/_{}[]",
}
STATISTICS = (*CLASSES, "other_bytes", "commonest_byte", "log_words", "word_length", "word_length_spread",
              "distinct_words", "log_lines", "distinct_lines", "line_words", "bytes_in_repeated_lines", "stopped_lines")


def statistics(text: str | None) -> list[float]:
    """The statistics of one text, all finite; null and empty texts give zeros."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * len(STATISTICS)
    size = len(data)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [float(counts[list(members)].sum()) / size for members in CLASSES.values()]
    words, lines = data.split(), [x for x in data.split(b"\n") if x]
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    distinct = set(lines)
    return [*shares, float(counts[128:].sum()) / size, float(counts.max()) / size,
            np.log1p(len(words)), float(lengths.mean()), float(lengths.std()), len(set(words)) / max(1, len(words)),
            np.log1p(len(lines)), len(distinct) / max(1, len(lines)), len(words) / max(1, len(lines)),
            1 - sum(map(len, distinct)) / size, sum(x.endswith(b".") for x in lines) / max(1, len(lines))]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(x) for x in texts], dtype=np.float64).reshape(len(texts), len(STATISTICS))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series(list(_table(texts)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> boosted_trees.BoostedTrees:
    """Fit to labelled documents (`labels`: doc_id, label 0 or 1).

    At most `max_rows` labelled rows are used, chosen by a hash of doc_id; only
    their statistics reach the driver. Null labels and labels without a document
    are ignored; of several labels of one document the largest counts.
    """
    known = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = texts_of(docs, hashed_sample(known, "doc_id", max_rows))
    rows = sample.select("doc_id", "label", text_statistics("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.array(rows.x.tolist(), dtype=np.float64).reshape(len(rows), len(STATISTICS))
    return boosted_trees.fit(x, rows.label.to_numpy(dtype=np.float64))


def quality_score(model: boosted_trees.BoostedTrees, text: Column) -> Column:
    """Probability that a text has label 1. Null counts as an empty text, which gets a score too."""
    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(_table(texts)))
    return score(text)


def score_documents(spark: SparkSession, data_dir: str, max_rows: int = 20_000,
                    threshold: float = 0.3) -> DataFrame:
    """Score every document for quality, learning from four fifths of the labelled ones.

    `held_out` marks the fifth of the documents that no model has seen. One row per
    document; an empty table gives no rows.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    known = labels.where(fold_of(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, known, max_rows)
    return (docs.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
