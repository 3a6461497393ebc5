"""Region keys that are not exact names in the region list, with a likely match.

Keys are counted per source and role first (partial aggregation absorbs hot
keys), then the few distinct unmatched keys are compared with the region list.
Unicode normalisation has no built-in Spark function, so it runs as a small
vectorised pandas UDF over the distinct keys only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc_fold(keys: pd.Series) -> pd.Series:
    """Trim, lower-case and NFC-normalise a key (None stays None)."""
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k.strip().lower()))


def state_name_audit(migration: DataFrame, listings: DataFrame, estimates: DataFrame,
                     provinces: DataFrame) -> DataFrame:
    # Both keys of a move are taken from one pass over the migration rows.
    ends = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("key")) for role in ("origin", "destination")])
    keyed = (migration.select(F.lit("census").alias("source"), F.inline(ends))
             .unionByName(listings.select(F.lit("listings").alias("source"), F.lit("state").alias("role"),
                                          F.col("state").alias("key")))
             .unionByName(estimates.select(F.lit("estimates").alias("source"), F.lit("state").alias("role"),
                                           F.col("state").alias("key"))))
    counts = (keyed.filter(F.col("key").isNotNull())
              .groupBy("source", "role", "key").agg(F.count(F.lit(1)).alias("rows")))
    # The region list is a fixed, small dimension.
    names = F.broadcast(provinces.select(F.col("state").alias("key")))
    unmatched = counts.join(names, "key", "left_anti")
    folded_names = (provinces.select(nfc_fold(F.col("state")).alias("fold"), F.col("state"))
                    .groupBy("fold").agg(F.min("state").alias("near_match")))
    return (unmatched.withColumn("fold", nfc_fold(F.col("key")))
            .join(F.broadcast(folded_names), "fold", "left")
            .select("source", "role", "key", "rows", "near_match"))
