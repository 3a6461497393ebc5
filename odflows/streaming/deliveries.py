"""Exactly-once landing and per-key recomputation for micro-batches.

Each micro-batch is landed under its own batch id, overwriting only that
folder, so a batch replayed after a restart lands the same rows again instead
of doubling them. The batch's keys (census files, crawls) are then recomputed
from everything landed so far for those keys, and the result is stored under
the same batch id. The current result for a key is the one written by the
latest batch that touched it. Results therefore do not depend on how rows were
split into batches, on arrival order, or on redelivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def land(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
        .write.mode("overwrite").parquet(_path(state_dir, "landed", f"batch={batch_id}"))


def _landed_for(spark: SparkSession, batch_id: int, state_dir: str, key: str) -> tuple[DataFrame, DataFrame]:
    """The keys of a landed batch, and all rows landed for them up to this batch.

    Most keys are new or come again soon. So the keys that came before are looked up in the narrow
    lists of touched keys and stored, and only the batches that hold one of them are read again. Their
    rows are not moved as long as the stored keys are few enough to be broadcast.
    """
    new = spark.read.parquet(_path(state_dir, "landed", f"batch={batch_id}")).where(F.col(key).isNotNull())
    keys = new.select(key).distinct()
    touched = read_or_none(spark, _path(state_dir, "touched"))
    if touched is None:
        return keys, new
    path = _path(state_dir, "again", f"batch={batch_id}")
    (touched.where(F.col("batch_id") < batch_id).join(keys, key, "left_semi")
     .groupBy(key).agg(F.collect_set("batch_id").alias("batches")).write.mode("overwrite").parquet(path))
    again = spark.read.parquet(path)
    batches = sorted(r[0] for r in again.select(F.explode("batches")).distinct().collect())
    if not batches:
        return keys, new
    earlier = spark.read.parquet(*[_path(state_dir, "landed", f"batch={n}") for n in batches])
    return keys, new.unionByName(earlier.join(again.select(key), key, "left_semi"))


def recompute(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, key: str,
              compute: Callable[[DataFrame], DataFrame]) -> None:
    """Land the batch, then recompute every key it touched from all rows landed for it."""
    land(batch, batch_id, state_dir)
    keys, rows = _landed_for(spark, batch_id, state_dir, key)
    compute(rows.drop("batch_id")).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
        .write.mode("overwrite").parquet(_path(state_dir, "results", f"batch={batch_id}"))
    # An explicit list of touched keys, so that a key whose result became empty is recorded too.
    # It is written last: until then readers keep the keys' earlier results.
    keys.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
        .write.mode("overwrite").parquet(_path(state_dir, "touched", f"batch={batch_id}"))


def current(spark: SparkSession, state_dir: str, key: str, schema) -> DataFrame:
    """Per key, the rows written by the latest batch that touched it."""
    touched = read_or_none(spark, _path(state_dir, "touched"))
    results = read_or_none(spark, _path(state_dir, "results"))
    if touched is None or results is None:
        return spark.createDataFrame([], schema)
    latest = touched.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return results.join(latest, [key, "batch_id"], "left_semi").drop("batch_id")


def run_stream(spark: SparkSession, source_dir: str, schema, state_dir: str, key: str,
               compute: Callable[[DataFrame], DataFrame], files_per_batch: int = 1) -> None:
    """Read the parquet deliveries now in `source_dir` as a stream and keep per-key results.

    The query runs until every delivery present at its start is processed, one
    micro-batch per `files_per_batch` files, and checkpoints its progress; a
    later call resumes after the last committed batch.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(source_dir))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        recompute(spark, df, batch_id, state_dir, key, compute)

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", _path(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
