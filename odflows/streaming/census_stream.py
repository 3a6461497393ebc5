"""Route totals kept current while census lines arrive as file deliveries.

Lines of one census file can arrive in any order and in any batch, the header
after its data included. Each micro-batch recomputes the route sums of the
files it touched from all their lines landed so far, so a file always counts
once, with the rules of its own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflows.operators.flows import route_totals
from odflows.sources import census as cs
from odflows.streaming import deliveries as dv

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType()),
])
PART_SCHEMA = "source_file string, origin string, destination string, migrants double"


def file_route_sums(lines: DataFrame) -> DataFrame:
    """Route sums per census file (the unit that is recomputed).

    Redelivered lines are dropped once they are parsed: only the few columns of work moves change place.
    """
    moves = (cs.work_filter(cs.parse_lines(lines))
             .filter(F.col("origin").isNotNull() & F.col("destination").isNotNull())
             .select("line_id", "source_file", "origin", "destination", "persons"))
    return (moves.dropDuplicates(["line_id"])
            .groupBy("source_file", "origin", "destination")
            .agg(F.sum("persons").alias("migrants")))


def census_stream_route_totals(spark: SparkSession, deliveries_dir: str, state_dir: str,
                               files_per_batch: int = 1) -> DataFrame:
    """Process the deliveries present now, then return route totals over everything landed."""
    dv.run_stream(spark, deliveries_dir, LINE_SCHEMA, state_dir, "source_file", file_route_sums, files_per_batch)
    parts = dv.current(spark, state_dir, "source_file", PART_SCHEMA)
    summed = parts.withColumnRenamed("migrants", "persons")
    return route_totals(summed)
