"""Landed job-search API pages: page health, the paging rule and listing rows.

A landed row is one HTTP request. Bodies are parsed with `json_object` into
a VARIANT, which keeps an absent member apart from an explicit JSON null (a
plain `from_json` would merge the two). All parsing happens map-side; the
exchanges are the de-duplication of redelivered copies and the window over a
crawl's pages, both on small page-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflows.functions.jsontext import json_object
from odflows.functions.once import with_computed
from odflows.sources.tables import materialize

DEFAULT_MAX_PAGES = 5
LATE_AFTER_SECONDS = 3600

PAGE_COLUMNS = ["fetch_id", "crawl_id", "state", "page", "status", "requested_at", "received_at"]

LISTING_COLUMNS = ["fetch_id", "pos", "crawl_id", "state", "listing_id", "title", "company",
                   "location", "category", "salary_min", "salary_max", "created", "url"]


def _parsed(body):
    """The body as a VARIANT when it is a JSON object, else null."""
    return json_object(body)


def _results():
    return F.expr("try_variant_get(doc, '$.results', 'array<variant>')")


def titled_results() -> F.Column:
    """How many results of the parsed body `doc` count as openings: all but those with a null title."""
    return F.expr("size(filter(try_variant_get(doc, '$.results', 'array<variant>'), e -> "
                  "try_variant_get(e, '$.title', 'variant') IS NULL OR try_variant_get(e, '$.title', 'string') IS NOT NULL))")


def page_summaries(job_pages: DataFrame, **members: F.Column) -> DataFrame:
    """One row per landed row, with its result count and why it is bad (null if good).

    Reasons, first that applies: 'request_error' (no status), 'http_error'
    (status outside 200-299), 'unparsable' (body not a JSON object),
    'no_results' (results absent, null or not an array), 'empty'. `members` are
    further columns, read from the parsed body `doc`.
    """
    doc = with_computed(job_pages.select(*PAGE_COLUMNS, "body"), doc=_parsed(F.col("body")))
    res = with_computed(doc.select(*PAGE_COLUMNS, "doc"), unparsable=F.col("doc").isNull(),
                        n=F.size(_results()), **members).drop("doc")
    return res.select(*PAGE_COLUMNS, *_verdict(), *members)


def _verdict() -> list[F.Column]:
    """`n_results` and `reason` of a page with status, `unparsable` and its number `n` of results."""
    reason = (F.when(F.col("status").isNull(), "request_error")
              .when((F.col("status") < 200) | (F.col("status") > 299), "http_error")
              .when(F.col("unparsable"), "unparsable")
              .when(F.col("n").isNull() | (F.col("n") < 0), "no_results")
              .when(F.col("n") == 0, "empty"))
    return [F.when(F.col("n") >= 0, F.col("n")).cast("int").alias("n_results"), reason.alias("reason")]


def distinct_pages(job_pages: DataFrame) -> DataFrame:
    """Page summaries with redelivered identical copies counted once (by fetch_id)."""
    return page_summaries(job_pages).dropDuplicates(["fetch_id"])


def with_crawl_stop(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Add `stop` and `kept` to de-duplicated page summaries.

    Within a crawl, `stop` is the smallest page number that is bad, or that lies
    in 1..max_pages and has no row. A page is kept when page <= max_pages and
    page < stop. One window per crawl: crawls hold a handful of pages, so no
    crawl is a hot partition even when one region is.
    """
    out = pages.withColumn("stop", _stop(pages, max_pages, F.col("reason").isNotNull()))
    kept = (F.col("page") <= max_pages) & (F.col("stop").isNull() | (F.col("page") < F.col("stop")))
    return out.withColumn("kept", F.coalesce(kept, F.lit(False)))


def page_cutoff(job_pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The pages the paging rule keeps, one row per fetch_id."""
    return (with_crawl_stop(distinct_pages(job_pages), max_pages)
            .filter("kept")
            .select("fetch_id", "crawl_id", "state", "page", "status", "requested_at",
                    "received_at", "n_results"))


def bad_page_quarantine(job_pages: DataFrame) -> DataFrame:
    """Every landed page the paging rule treats as bad, with its reason."""
    return bad_pages(distinct_pages(job_pages))


def bad_pages(pages: DataFrame) -> DataFrame:
    """The bad ones of de-duplicated page summaries."""
    return (pages.filter(F.col("reason").isNotNull())
            .select("fetch_id", "crawl_id", "state", "page", "status", "requested_at", "reason"))


def _text(path: str, default: str) -> F.Column:
    member = f"try_variant_get(e, '{path}', 'variant')"
    return F.expr(f"CASE WHEN {member} IS NULL THEN '{default}' "
                  f"ELSE try_variant_get(e, '{path}', 'string') END")


def _number(path: str) -> F.Column:
    member = f"try_variant_get(e, '{path}', 'variant')"
    return F.expr(f"CASE WHEN {member} IS NULL THEN CAST(0.0 AS DOUBLE) "
                  f"WHEN schema_of_variant({member}) = 'BOOLEAN' THEN CAST(NULL AS DOUBLE) "
                  f"ELSE try_variant_get(e, '{path}', 'double') END")


def _members() -> list[F.Column]:
    """The members of a listing, read from the element `e` of its page's results."""
    return [F.expr("try_variant_get(e, '$.id', 'string')").alias("listing_id"),
            _text("$.title", "").alias("title"),
            _text("$.company.display_name", "").alias("company"),
            _text("$.location.display_name", "").alias("location"),
            _text("$.category.label", "Other").alias("category"),
            _number("$.salary_min").alias("salary_min"),
            _number("$.salary_max").alias("salary_max"),
            _text("$.created", "").alias("created"),
            _text("$.redirect_url", "").alias("url")]


def flatten_listings(job_pages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of `results` of every page whose body is a JSON object.

    No paging rule applies here. Absent members give '' (text), 'Other'
    (category) or 0.0 (salaries); a null company, location or category object
    counts as absent; an explicit JSON null stays null. Identical redelivered
    copies count once.
    """
    keep = ["fetch_id", "crawl_id", "state", *extra]
    exploded = (job_pages.select(*keep, _parsed(F.col("body")).alias("doc"))
                .select(*keep, F.posexplode(_results()).alias("pos", "e")))
    # The member look-ups read from the exploded element, one parse per body.
    flat = exploded.select("fetch_id", F.col("pos").cast("int").alias("pos"), "crawl_id", "state", *_members(), *extra)
    return flat.dropDuplicates(["fetch_id", "pos"])


def _stop(rows: DataFrame, max_pages: int, bad: F.Column) -> F.Column:
    """The crawl's stop page over `rows` (all rows of each crawl in one window)."""
    w = Window.partitionBy("crawl_id")
    bad_min = F.min(F.when(bad, F.col("page"))).over(w)
    if max_pages < 1:
        return bad_min
    present = F.collect_set(F.when(F.col("page").between(1, max_pages), F.col("page"))).over(w)
    missing_min = F.array_min(F.filter(F.sequence(F.lit(1), F.lit(max_pages)),
                                       lambda p: ~F.array_contains(present, p)))
    return F.least(bad_min, missing_min)


def ingest_listings_detailed(job_pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Listings of the kept pages, with the page's number and request time.

    Each body is parsed once, map-side: every page becomes its listing rows
    (or one marker row when it has none), already flattened. Redelivered copies
    are dropped with partial aggregation before the first exchange; the unique
    rows are then partitioned by crawl for the paging rule's window, with no
    join back to a page table.
    """
    meta = ["fetch_id", "crawl_id", "state", "page", "status", "requested_at"]
    doc = with_computed(job_pages.select(*meta, "body"), doc=_parsed(F.col("body")))
    res = with_computed(doc.select(*meta, "doc"), results=_results(), unparsable=F.col("doc").isNull())
    n = F.size("results")
    bad = (F.col("status").isNull() | (F.col("status") < 200) | (F.col("status") > 299) | F.col("unparsable")
           | F.col("results").isNull() | (n <= 0))
    rows = (res.select(*meta, bad.alias("bad"), F.posexplode_outer("results").alias("pos", "e"))
            .select(*[c for c in meta if c != "status"], "bad", F.col("pos").cast("int").alias("pos"), *_members()))
    # Redelivered copies collapse map-side (partial aggregation) before any exchange, so even a page
    # landed millions of times sends few rows to one task; the window then shuffles unique rows by crawl.
    unique = rows.dropDuplicates(["crawl_id", "fetch_id", "pos"])
    judged = unique.withColumn("stop", _stop(unique, max_pages, F.col("bad")))
    kept = ((F.col("page") <= max_pages) & (F.col("stop").isNull() | (F.col("page") < F.col("stop")))
            & ~F.col("bad") & F.col("pos").isNotNull())
    return judged.filter(kept).select(*LISTING_COLUMNS, "page", "requested_at")


def ingest_listings(job_pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The raw listings table: listing rows of exactly the pages the paging rule keeps.

    A listing seen in several crawls gives one row per sighting.
    """
    return ingest_listings_detailed(job_pages, max_pages).select(*LISTING_COLUMNS)


def parse_pages(job_pages: DataFrame, path: str) -> DataFrame:
    """Parse every landed page once and store the result at `path`, without an exchange.

    One row per listing, or one without `pos` for a page that has none. Each row carries its
    page's columns and verdict, which a columnar file hardly notices, and `copy`, the number of
    the landed row: redelivered copies of a page differ in it alone. `parsed_verdicts` and
    `parsed_listings` read the stored table.
    """
    doc = with_computed(job_pages.select(*PAGE_COLUMNS, "body", F.monotonically_increasing_id().alias("copy")),
                        doc=_parsed(F.col("body")))
    res = with_computed(doc.select(*PAGE_COLUMNS, "copy", "doc"), results=_results(), unparsable=F.col("doc").isNull())
    (res.withColumn("n", F.size("results"))
     .select("copy", *PAGE_COLUMNS, *_verdict(), F.posexplode_outer("results").alias("pos", "e"))
     .select("copy", *PAGE_COLUMNS, "n_results", "reason", F.col("pos").cast("int").alias("pos"), *_members())
     .write.mode("overwrite").parquet(path))
    return job_pages.sparkSession.read.parquet(path)


def parsed_verdicts(parsed: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """One row per page with its verdict and whether it is kept; `copy` is the landed row that counts.

    Reads the narrow page columns only.
    """
    page = F.struct("copy", *[c for c in PAGE_COLUMNS if c != "fetch_id"], "n_results", "reason")
    pages = (parsed.where("pos is null or pos = 0").groupBy("fetch_id").agg(F.min(page).alias("page"))
             .select("fetch_id", "page.*"))
    return with_crawl_stop(pages, max_pages)


def parsed_listings(parsed: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Listings of the kept pages, as `ingest_listings_detailed` gives them.

    The verdict comes first, from page columns alone. The listings then meet the stored numbers of the
    kept landed rows: where these are few they are broadcast and no listing moves, else each moves once.
    """
    kept = materialize(parsed_verdicts(parsed, max_pages).where("kept").select("copy"), "kept-pages")
    return (parsed.where("pos is not null").join(kept, "copy", "left_semi")
            .select(*LISTING_COLUMNS, "page", "requested_at"))


def latest_crawls(job_pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per region its latest crawl, the number of listings fetched, and the total that the service reports.

    `total` is the `count` of the crawl's first kept page, but at least the number of listings fetched.
    """
    count = F.expr("CASE WHEN schema_of_variant(try_variant_get(doc, '$.count', 'variant')) "
                   "RLIKE '^(BIGINT|DECIMAL|DOUBLE|FLOAT)' THEN try_variant_get(doc, '$.count', 'double') END")
    pages = (with_crawl_stop(page_summaries(job_pages, count=count).dropDuplicates(["fetch_id"]), max_pages)
             .where("kept").groupBy("state", "crawl_id")
             .agg(F.max("requested_at").alias("at"), F.sum("n_results").alias("fetched"),
                  # A struct, as the smallest page counts even if it has no count.
                  F.min(F.struct("page", "fetch_id", "count")).alias("first")))
    latest = pages.groupBy("state").agg(F.max(F.struct("at", "crawl_id", "fetched", "first")).alias("last"))
    return latest.select("state", "last.crawl_id", "last.fetched",
                         F.greatest(F.col("last.first.count"), F.col("last.fetched").cast("double")).alias("total"))


def page_fetch_health(job_pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per requested region: requests, crawls, failures by kind, kept pages and lateness."""
    pages = with_crawl_stop(distinct_pages(job_pages), max_pages)
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > LATE_AFTER_SECONDS * 1_000_000
    r = F.col("reason")
    return (pages.groupBy("state")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("crawl_id").alias("crawls"),
                 F.count(F.when(r.isin("request_error", "http_error"), 1)).alias("failed"),
                 F.count(F.when(r == "unparsable", 1)).alias("unparsable"),
                 F.count(F.when(r.isin("no_results", "empty"), 1)).alias("empty"),
                 F.count(F.when(F.col("kept"), 1)).alias("kept_pages"),
                 F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_results"))), F.lit(0)).cast("bigint")
                 .alias("kept_listings"),
                 F.count(F.when(late, 1)).alias("late")))


def crawl_stop_report(job_pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per crawl: pages landed and kept, listings kept, and where and why paging stopped."""
    pages = with_crawl_stop(distinct_pages(job_pages), max_pages)
    order = F.when(F.col("reason") == "request_error", 1).when(F.col("reason") == "http_error", 2) \
        .when(F.col("reason") == "unparsable", 3).when(F.col("reason") == "no_results", 4) \
        .when(F.col("reason") == "empty", 5)
    at_stop = F.col("page") == F.col("stop")
    agg = (pages.groupBy("crawl_id")
           .agg(F.min("state").alias("state"),
                F.min("requested_at").alias("started_at"),
                F.count(F.lit(1)).alias("landed"),
                F.count(F.when(F.col("kept"), 1)).alias("kept"),
                F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_results"))), F.lit(0)).cast("bigint")
                .alias("kept_listings"),
                F.first("stop").alias("stop_page"),
                F.min(F.when(at_stop & F.col("reason").isNotNull(), F.struct(order, F.col("reason"))))
                .alias("first_bad")))
    stop_reason = (F.when(F.col("stop_page").isNull(), F.lit(None).cast("string"))
                   .when(F.col("first_bad").isNull(), "missing")
                   .otherwise(F.col("first_bad.reason")))
    return agg.select("crawl_id", "state", "started_at", "landed", "kept", "kept_listings",
                      F.col("stop_page").cast("int").alias("stop_page"),
                      stop_reason.alias("stop_reason"))


def late_page_report(job_pages: DataFrame, offset_seconds: int | None = None) -> DataFrame:
    """Per region and local request day: pages, late pages and the longest delay."""
    from odflows.functions.clock import IST_OFFSET_SECONDS, local_date
    off = IST_OFFSET_SECONDS if offset_seconds is None else offset_seconds
    pages = job_pages.select("fetch_id", "state", "requested_at", "received_at").dropDuplicates(["fetch_id"])
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000)) \
        .cast("bigint")
    return (pages.select("state", local_date(F.col("requested_at"), off).alias("day"), delay.alias("delay"))
            .groupBy("state", "day")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count(F.when(F.col("delay") > LATE_AFTER_SECONDS, 1)).alias("late_pages"),
                 F.max("delay").alias("max_delay_s")))
