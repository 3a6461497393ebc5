"""Publishing: the dashboard's data block, placing it in pages, and the badge.

The edits are column expressions over a table of pages. Markers and anchors
are matched as literal text (quoted for the regex engine) and the block is
inserted literally, so '$' and backslashes in it have no special meaning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflows.functions.clock import as_of_literal, badge_date_text, stamp_text
from odflows.operators.report import state_hotspots

START_MARKER = "// ── BEGIN GENERATED DATA ──"
END_MARKER = "// ── END GENERATED DATA ──"
ANCHOR = "const REGION_COORDS"
SCRIPT_END = "</script>"
PLACEHOLDER = "Sample figures 2021"
BADGE_PREFIX = "Live · Updated "
# An earlier badge date: two digits, three word characters, four digits.
_DATED_BADGE = r"Live · Updated \p{Nd}{2} [\p{L}\p{Nd}_]{3} \p{Nd}{4}"


def regex_quote(text: str) -> str:
    """The text as a literal Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def literal_replacement(text: Column) -> Column:
    """Escape a replacement text so that '$' and '\\' are taken literally."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), r"\$", r"\\\$")


def refresh_stamp(instants: DataFrame, column: str = "as_of") -> DataFrame:
    """The dashboard stamp and badge date of each instant, at the fixed +05:30 offset."""
    ts = F.col(column)
    return instants.select(ts.alias("as_of"), stamp_text(ts).alias("stamp"),
                           badge_date_text(ts).alias("badge_date"))


def _json_text(c: Column) -> Column:
    """JSON text that is safe inside a script element."""
    return F.replace(c, F.lit("</"), F.lit("<\\/"))


def render_data_block(reports: DataFrame, as_of: datetime | None = None,
                      start_marker: str = START_MARKER, end_marker: str = END_MARKER) -> DataFrame:
    """One script data block per report: markers, stamp comment and four constants."""
    stamp = stamp_text(as_of_literal(as_of))
    # An object has no null key, so openings without a region are left out of it.
    hot = (state_hotspots(reports).where("state is not null")
           .groupBy("report_id")
           .agg(F.array_sort(F.collect_list(F.struct("first_pos", "state", "total_openings"))).alias("h"))
           .select("report_id", F.map_from_arrays(F.transform("h", lambda x: x["state"]),
                                                  F.transform("h", lambda x: x["total_openings"]))
                   .alias("hotspots")))
    summary = F.struct("total_job_openings", "total_migration_routes", "total_migrants", "states_covered")
    empty = F.create_map().cast("map<string,bigint>")
    joined = reports.join(hot, "report_id", "left").withColumn("hotspots", F.coalesce("hotspots", empty))
    lines = [
        F.lit(start_marker),
        F.concat(F.lit("// Last refreshed: "), stamp),
        F.concat(F.lit("const LIVE_SUMMARY = "), _json_text(F.to_json(summary, {"ignoreNullFields": "false"})), F.lit(";")),
        F.concat(F.lit("const LIVE_MIGRATION_FLOWS = "),
                 _json_text(F.to_json(F.col("flows"), {"ignoreNullFields": "false"})), F.lit(";")),
        F.concat(F.lit("const LIVE_JOB_HOTSPOTS = "), _json_text(F.to_json("hotspots")), F.lit(";")),
        F.concat(F.lit('const LAST_UPDATED = "'), stamp, F.lit('";')),
        F.lit(end_marker),
    ]
    return joined.select("report_id", F.concat_ws("\n", *lines).alias("block"))


def _insert_before(html: Column, needle: str, text: Column) -> Column:
    at = F.instr(html, needle)
    return F.concat(html.substr(F.lit(1), at - 1), text, html.substr(at, F.length(html)))


def upsert_block(pages: DataFrame, block: Column, start_marker: str = START_MARKER,
                 end_marker: str = END_MARKER, anchor: str = ANCHOR, keep: tuple[str, ...] = ()) -> DataFrame:
    """Put the block into each page and say where it went. Further columns to `keep` can be named.

    With a start marker present, every span from a start marker to the nearest
    following end marker becomes the block ('replaced'; 'unchanged' if there is
    no such span). Otherwise the block goes before the first anchor ('anchor'),
    else before the first '</script>' ('script'), else nothing changes.
    """
    html = F.col("html")
    span = "(?s)" + regex_quote(start_marker) + ".*?" + regex_quote(end_marker)
    has_start = F.instr(html, start_marker) > 0
    has_span = html.rlike(span)
    inserted = F.concat(F.lit("\n"), block, F.lit("\n\n"))
    action = (F.when(has_start & has_span, "replaced")
              .when(has_start, "unchanged")
              .when(F.instr(html, anchor) > 0, "anchor")
              .when(F.instr(html, SCRIPT_END) > 0, "script")
              .otherwise("unchanged"))
    new_html = (F.when(F.col("action") == "replaced", F.regexp_replace(html, F.lit(span), literal_replacement(block)))
                .when(F.col("action") == "anchor", _insert_before(html, anchor, inserted))
                .when(F.col("action") == "script", _insert_before(html, SCRIPT_END, inserted))
                .otherwise(html))
    return (pages.withColumn("action", action)
            .withColumn("html", new_html)
            .select("page_id", "url", "html", "action", *keep))


def rewrite_badge(pages: DataFrame, badge_date: Column, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace every placeholder or earlier dated badge with 'Live · Updated <date>'."""
    pattern = regex_quote(placeholder) + "|" + _DATED_BADGE
    badge = F.concat(F.lit(BADGE_PREFIX), badge_date)
    html = F.col("html")
    return pages.select(
        "page_id",
        F.regexp_replace(html, F.lit(pattern), literal_replacement(badge)).alias("html"),
        F.size(F.regexp_extract_all(html, F.lit(pattern), 0)).cast("int").alias("replaced"),
        *[c for c in pages.columns if c not in ("page_id", "html")])


def publish_region_pages(pages: DataFrame, reports: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Put each region's own report (see `region_reports`) into the pages whose title is exactly the region.

    `routes` and `listings` count what the report holds. Pages of no region stay as they are, with
    the action 'no_region'.
    """
    blocks = (reports.join(render_data_block(reports, as_of), "report_id")
              .select(F.col("report_id").alias("state"), F.col("total_migration_routes").alias("routes"),
                      F.col("total_job_openings").alias("listings"), "block"))
    title = F.regexp_extract("html", "(?s)<title>(.*?)</title>", 1)
    titled = pages.select("page_id", "url", "html", title.alias("title"))
    own = titled.join(blocks, F.col("title") == F.col("state"))
    placed = upsert_block(own, F.col("block"), keep=("state", "routes", "listings"))
    stamp = as_of_literal(as_of)
    columns = ["page_id", "url", "state", "routes", "listings", "html", "action", "last_updated"]
    published = rewrite_badge(placed, badge_date_text(stamp)).withColumn("last_updated", stamp_text(stamp)).select(columns)
    others = (titled.join(blocks.select("state"), F.col("title") == F.col("state"), "left_anti")
              .select("page_id", "url", "html", F.lit("no_region").alias("action")))
    return published.unionByName(others, allowMissingColumns=True)
