"""Allow or block pages by their URL: prefix rules first, then a list of blocked URLs.

The list may be far larger than memory. A blocked Bloom filter of its canonical
URLs, whose size is bounded, is broadcast and lets only possible hits through
to an exact join with the list, which removes the false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflows.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS = 8         # 64-bit words in a block of the filter; a URL sets one bit in each
MAX_BLOCKS = 1 << 17  # 8 MB of bits: about 7 million URLs at 10 bits each; more URLs only cost more exact checks


def url_host(url: Column) -> Column:
    """From the first `://` to the next `/`, `?` or `#`, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty if there is no `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, query, `www.`, `m.` or closing slash."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, "/+$", ""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`, else null.

    `rules` has (verdict, host, path prefix). A rule fits its host and all subdomains.
    Of equally long rules the first in code-point order wins. The rules become one
    expression, so keep them to some hundreds and put single URLs into the list.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]))
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, h, p in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bits(url: Column) -> list[Column]:
    """One bit for each word of the URL's block."""
    h = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"),
                            F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter's blocks that hold a bit: at most `blocks` rows of `block` and `word0` to `word7`."""
    return (listed.select(_block(F.col("url"), blocks).alias("block"),
                          *[b.alias(f"word{i}") for i, b in enumerate(_bits(F.col("url")))])
            .groupBy("block").agg(*[F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS)]))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]],
               max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to pages (page_id, url).

    The longest fitting rule decides. Without one, a page whose canonical URL is in
    `listed` (column `url`, canonical; repeats and nulls are harmless) is blocked and
    any other is allowed. Null URLs and texts without `://` have empty host and path,
    which no rule or listed URL fits. Every page gives one row.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("probe", canonical_url(F.col("host"), F.col("path"))))
    # Written once for its three uses; a stored list also lets adaptive execution split the rows of a hot URL.
    listed = materialize(listed.where("url != ''").select("url").distinct(), "listed-urls")
    blocks = max(1, min(max_blocks, listed.count() * 10 // (64 * WORDS) + 1))
    hit = reduce(lambda a, b: a & b, [F.col(f"word{i}").bitwiseAND(b) != 0
                                      for i, b in enumerate(_bits(F.col("probe")))])
    # At most `blocks` rows of 72 bytes, whatever the length of the list.
    tested = (parts.withColumn("block", _block(F.col("probe"), blocks))
              .join(F.broadcast(bloom_filter(listed, blocks)), "block", "left")
              .withColumn("possible", F.col("fit").isNull() & F.coalesce(hit, F.lit(False))))
    result = ["page_id", "host", "path", F.col("fit.rule").alias("rule")]
    sure = tested.where(~F.col("possible")).select(*result, F.coalesce("fit.verdict", F.lit("allow")).alias("verdict"))
    checked = (tested.where("possible").join(listed.withColumnRenamed("url", "probe").withColumn("found", F.lit(True)),
                                             "probe", "left")
               .select(*result, F.when(F.col("found"), "block").otherwise("allow").alias("verdict")))
    return sure.unionByName(checked)
