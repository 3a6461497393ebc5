"""Deterministic 1-based positions over a total order, without a single-task window.

`row_number()` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by the sort, each partition is numbered
locally, and the per-partition row counts (one small row per partition) give
the offsets, so the work stays spread over the cluster. The sorted rows are
stored once with their partition and row ids, and both the counts and the
numbering read that copy: computing the sort twice could cut it differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflows.sources.tables import materialize


def with_position(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add `name`, the 1-based position of each row in `order` (ties must be broken by it)."""
    sorted_df = materialize(df.orderBy(*order)
                            .withColumn("_pid", F.spark_partition_id())
                            .withColumn("_mid", F.monotonically_increasing_id()), "sorted")
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    # One row per partition of the sort: its size is bounded by the partition count.
    joined = sorted_df.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    pos = (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_offset", "_first")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered 1..k (a distributed top-k, then k rows ranked)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
