"""Choosing the migration source: census files, or built-in sample routes."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflows.sources import census as cs

log = logging.getLogger(__name__)

SAMPLE_REASON = "work/employment"
COLUMNS = ["source", *cs.MIGRATION_COLUMNS]


def tag_fallback(routes: DataFrame) -> DataFrame:
    """Sample routes as migration rows: every row a work move, with no file or line."""
    return routes.select(
        F.lit("fallback").alias("source"), F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("int").alias("line_no"), "origin", "destination",
        F.lit(SAMPLE_REASON).alias("reason"), F.col("persons").cast("double").alias("persons"),
        F.lit(None).cast("double").alias("males"), F.lit(None).cast("double").alias("females"))


def tag_census(migration: DataFrame) -> DataFrame:
    return migration.select(F.lit("census").alias("source"), *cs.MIGRATION_COLUMNS)


def source_fallback(census_lines: DataFrame | None, fallback_routes: DataFrame) -> DataFrame:
    """Census migration rows when the census source exists (even empty), else the sample routes."""
    if census_lines is not None:
        log.info("migration source: census")
        return tag_census(cs.load_work_migration(census_lines))
    log.info("migration source: fallback sample routes")
    return tag_fallback(fallback_routes)


def choose_migration(spark: SparkSession, census_path: str, fallback_routes: DataFrame) -> DataFrame:
    """Read the census lines at `census_path`; only a missing path selects the fallback."""
    try:
        lines = spark.read.parquet(census_path)
        lines.schema  # resolves the path now
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):  # the folder exists but holds no file yet
            lines = spark.createDataFrame([], "line_id bigint, source_file string, line_no int, line string")
        elif "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            lines = None
        else:
            raise
    return source_fallback(lines, fallback_routes)
