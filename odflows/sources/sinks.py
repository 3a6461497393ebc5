"""Writers for the CSV, JSON and page outputs, and readers that check them.

CSV follows RFC 4180: fields with a comma, quote or line break are quoted and
quotes are doubled; nothing is trimmed. Spark's CSV defaults differ (backslash
escapes, trimmed values), so the options are set explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odflows.operators.ordering import with_position

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, replacing the previous output at `path`."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def write_ranked_csv(ranked: DataFrame, path: str, columns: list[str], rank: str = "rank") -> None:
    """Write rows in rank order: a range-partitioned sort, so part files follow the order."""
    write_csv(ranked.orderBy(rank).select(*columns), path)


def read_ranked_csv(spark: SparkSession, path: str, schema: StructType, rank: str = "rank") -> DataFrame:
    """Read files written in order back with their 1-based position across files (in name order).

    With multiLine on, each file is read whole by one task, so row ids rise
    with line order inside a file.
    """
    rows = (read_csv(spark, path, schema)
            .withColumn("_file", F.input_file_name())
            .withColumn("_row", F.monotonically_increasing_id()))
    return with_position(rows, [F.col("_file"), F.col("_row")], rank).drop("_file", "_row")


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write a one-row frame as a single JSON document, indented, nulls kept."""
    text = doc.select(F.to_json(F.struct(*doc.columns), {"pretty": "true", "ignoreNullFields": "false"})
                      .alias("value"))
    text.coalesce(1).write.mode("overwrite").text(path)


def read_json_document(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def write_sections(doc: DataFrame, path: str, sections: list[str]) -> None:
    """Write each list of a report on its own, one row per element, for large reports."""
    for s in sections:
        (doc.select(F.posexplode(s).alias("pos", "item")).select("pos", "item.*")
         .write.mode("overwrite").parquet(f"{path.rstrip('/')}/{s}"))


def write_pages(pages: DataFrame, path: str, input_paths: list[str] | None = None) -> None:
    """Persist published pages to a location other than any input, replacing it whole."""
    for p in input_paths or []:
        if p and p.rstrip("/") == path.rstrip("/"):
            raise ValueError("pages must be written to a new location, not over their input")
    pages.write.mode("overwrite").parquet(path)
