"""Reading the landed tables and finding a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """One landed table, stored as `<data_dir>/<name>.parquet`.

    With `spread`, a table whose scan yields fewer splits than the cluster has
    cores (a few large row groups) is spread round-robin first, so that the
    parsing that follows uses every core. Scans with enough splits are left as
    they are and add no exchange.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Outputs, checkpoints and stream state go below it so that they survive the
    loss of an executor. Only a local session without the setting gets a fresh
    folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="odflows-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run's outputs."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write `df` as a parquet table below the shared folder and read it back.

    This cuts the lineage in one pass over the data, and the stored table
    survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = f"{fresh_dir(spark, label)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
