"""A Bloom filter of 64-bit hashes that Python tasks can ask about whole arrays at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 22  # 32 MB, whatever the number of keys: with more keys it only lets more through


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The filter's words. Each key sets two bits of one word."""
    words = 1 << max(6, min(MAX_WORDS - 1, keys.count() // 6).bit_length())

    def bit(shift: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"),
                               F.shiftrightunsigned(_mixed(F.col(column)), shift).bitwiseAND(F.lit(63)).cast("int"))
    rows = (keys.select(_mixed(F.col(column)).bitwiseAND(F.lit(words - 1)).alias("word"),
                        bit(40).bitwiseOR(bit(50)).alias("bits"))
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(words, dtype=np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table


def _mixed(key: Column) -> Column:
    """Spread keys whose low bits are alike."""
    return key.bitwiseXOR(F.shiftrightunsigned(key, 29)).bitwiseXOR(F.shiftrightunsigned(key, 43))


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys (signed 64-bit) that are surely not in the filter."""
    wide = keys.view(np.uint64)
    wide = wide ^ (wide >> np.uint64(29)) ^ (wide >> np.uint64(43))
    bits = np.uint64(1) << ((wide >> np.uint64(40)) & np.uint64(63)) | np.uint64(1) << ((wide >> np.uint64(50)) & np.uint64(63))
    return table.view(np.uint64)[wide & np.uint64(len(table) - 1)] & bits == bits
