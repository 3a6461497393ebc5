"""Prepare a corpus for training: known languages only, no duplicates, no benchmark items, encoded as tokens.

Each stage takes what its predecessor kept, with the columns of the documents table, and
returns a table of the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflows.llm import byte_bpe, contamination, exact_duplicates, language, near_duplicates
from odflows.sources.tables import fresh_dir, materialize, read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Leave out the documents whose doc_id is in `dropped`, usually a small part of them."""
    return docs.join(materialize(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without an identifiable language: null texts and texts without a letter.

    The same texts are dropped when no document says its language, so that there is none to learn.
    """
    model = language.language_model_of(docs)
    if not model.languages:
        return docs.where(language.has_letters(F.col("text")))
    found = language.identify(model, F.col("text"))
    return docs.where(found["lang"] != language.UNKNOWN)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the longest spelling of each text."""
    index = exact_duplicates.open_index(spark, fresh_dir(spark, "digest-index"))
    return _without(docs, exact_duplicates.find_duplicates(docs, index).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, contamination.find_contamination(docs, read_table(spark, data_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    ranks = byte_bpe.read_ranks()
    return (byte_bpe.encode(docs, ranks)
            .withColumn("text", byte_bpe.decode(F.col("token_ids"), ranks).cast("string")))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
