"""Folds and bounded samples of labelled rows, chosen by hashes of the key so that reruns agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(key: Column, folds: int) -> Column:
    """The key's fold, 0 to folds - 1: the CRC-32 of its text, modulo `folds`."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(folds))


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most `size` rows, those with the smallest hash of `key`. Keep `rows` narrow: they meet in a top-k."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def texts_of(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The text of each sampled document. `sample` is a bounded sample with doc_id, so it is broadcast."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
