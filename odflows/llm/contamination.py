"""Find documents that hold items of a benchmark.

A document's windows of an item's length are compared with the item. Windows that
share no run of words with an item cannot be similar to it, so only those that line up
with an item at a shared run are looked at: their SimHash fingerprints are matched with the items' in blocks of bits,
which finds every pair within the radius, and an exact similarity of the runs of
words decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflows.sources.tables import materialize, read_table

BITS = 64
BROADCAST_ROWS = 1_000_000  # of 24 bytes


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def runs_of(words: Column, size: Column) -> Column:
    """A hash for each run of `size` words; empty if there are fewer."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda i: F.xxhash64(F.slice(words, i + 1, size)))).otherwise(F.array())


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in more than half of the hashes."""
    def bit(found: Column, b: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.call_function("getbit", h, b) == 1))
        return F.when(2 * ones > F.size(hashes),
                      found.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), b))).otherwise(found)
    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("bigint"), bit)


def _blocks(blocks: int) -> list[list[int]]:
    return [list(range(BITS * k // blocks, BITS * (k + 1) // blocks)) for k in range(blocks)]


def _signed(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def find_contamination(docs: DataFrame, benchmark: DataFrame, run: int = 5, similarity: float = 0.8,
                       blocks: int = 10) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it holds.

    An item counts as held if a window with its number of words has a similarity of at
    least `similarity`: the weight of the runs of `run` words that both have, over the
    weight of those that either has, where a run weighs as often as it occurs. Items of
    fewer words are one run. The radius of the fingerprints is 2 * `blocks` - 1 bits: within
    it, some block differs in one bit at most. Items without a word are never held, and
    null texts count as empty. Returns doc_id, item_id, first_word (counted from 0) and
    similarity of the best window, the first of equals.
    """
    items = materialize(benchmark.select("item_id", words_of(F.col("text")).alias("words"))
                        .where(F.size("words") > 0).dropDuplicates(["item_id"])
                        .withColumn("length", F.size("words"))
                        .withColumn("run", F.least("length", F.lit(run)))
                        .withColumn("runs", runs_of(F.col("words"), F.col("run")))
                        .select("item_id", "length", "run", "runs", simhash(F.col("runs")).alias("item_print")), "items")
    starts = items.select("item_id", "length", "run", F.posexplode("runs").alias("at", "hash"))
    if starts.count() <= BROADCAST_ROWS:
        starts = F.broadcast(starts)
    sizes = [r.run for r in items.select("run").distinct().collect()]  # at most `run` values
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    hits = None
    for size in sizes:
        found = (words.select("doc_id", F.size("words").alias("doc_words"),
                              F.posexplode(runs_of(F.col("words"), F.lit(size))).alias("place", "hash"))
                 .join(starts.where(F.col("run") == size), "hash")
                 .select("doc_id", "item_id", "length", "run",
                         F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("doc_words") - F.col("length")))
                         .alias("first_word")))
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, first_word int, similarity double")
    places = materialize(hits.select("doc_id", "length", "run", "first_word").distinct(), "places")
    windows = (places.join(words, "doc_id")
               .select("doc_id", "length", "first_word",
                       runs_of(F.slice("words", F.col("first_word") + 1, F.col("length")), F.col("run")).alias("window_runs"))
               .where(F.size("window_runs") > 0)
               .withColumn("window_print", simhash(F.col("window_runs"))))
    windows = materialize(windows, "windows")
    masks = _blocks(blocks)
    window_blocks = windows.select("doc_id", "length", "first_word", "window_print", F.posexplode(F.array(
        *[F.col("window_print").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("block", "value"))
    item_blocks = items.select("item_id", "length", "item_print", F.posexplode(F.array(*[
        F.array(*[F.col("item_print").bitwiseAND(F.lit(_signed(m))).bitwiseXOR(F.lit(flip))
                  for flip in (0, *(_signed([b]) for b in m))]) for m in masks])).alias("block", "values"))
    item_blocks = item_blocks.select("item_id", "length", "item_print", "block", F.explode("values").alias("value"))
    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) < 2 * blocks
    pairs = (window_blocks.join(item_blocks, ["length", "block", "value"]).where(near)
             .select("doc_id", "length", "first_word", "item_id").distinct())
    both = (pairs.join(windows, ["doc_id", "length", "first_word"]).join(items.select("item_id", "runs"), "item_id"))
    shared = F.aggregate(F.array_distinct("runs"), F.lit(0), lambda total, h: total + F.least(
        F.size(F.filter("runs", lambda x: x == h)), F.size(F.filter("window_runs", lambda x: x == h))))
    scored = (both.withColumn("shared", shared)
              .withColumn("similarity", F.col("shared") / (F.size("runs") + F.size("window_runs") - F.col("shared")))
              .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("first"))).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.first")).alias("first_word"), F.col("best.similarity").alias("similarity"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the table that holds a benchmark item, with the item."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
