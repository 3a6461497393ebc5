"""Find exact duplicates with a stored index of text digests.

Texts are equal if they are identical once white space is deleted. The index is a
table of digests, bucketed and sorted by digest; a new batch is compared with it by
a sort-merge anti-join, which needs no exchange of the index, and its new digests
are appended.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflows.sources.tables import fresh_dir, materialize, read_table


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without spaces, tabs and line breaks; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256))


def open_index(spark: SparkSession, path: str, buckets: int = 32) -> str:
    """The table name of the digest index stored in folder `path`, which is made if it is new.

    An index keeps its number of buckets; choose it so that a bucket fits a task.
    """
    name = f"text_digests_{zlib.crc32(path.encode()):08x}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def find_duplicates(docs: DataFrame, index: str, buckets: int = 32) -> DataFrame:
    """Decide for each document (doc_id, text) whether it stays, and add new texts to the index.

    Of equal texts in one batch the longest original stays, then the smallest doc_id;
    a text that the index already has stays with the document it has there. Returns one
    row per input row: doc_id, keep_id, group_size (equal texts in this batch), kept and
    digest. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                                   F.coalesce(F.length("text"), F.lit(0)).alias("size")), "digests")
    best = F.min(F.struct((-F.col("size")).alias("size"), "doc_id"))
    groups = rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    known = spark.table(index)
    new = groups.join(known, "digest", "left_anti").select("digest", "group_size", F.col("best.doc_id").alias("keep_id"))
    old = groups.select("digest", "group_size").join(known, "digest")
    decided = materialize(new.withColumn("new", F.lit(True)).unionByName(old.withColumn("new", F.lit(False))), "groups")
    (decided.where("new").select("digest", "keep_id").repartition(buckets, "digest")
     .write.insertInto(index))
    # Both sides are stored tables, so adaptive execution can split the rows of a text with very many copies.
    return (rows.join(decided, "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest"))


def deduplicate_documents(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Decisions for the whole documents table, by default with an index that is new to this run."""
    index = open_index(spark, index_path or fresh_dir(spark, "digest-index"))
    found = find_duplicates(read_table(spark, data_dir, "documents"), index)
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
