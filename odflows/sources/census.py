"""Census migration files, landed one physical line per row.

Each file's first line is its header. Headers differ between files in case,
spacing, underscores and column order, so every data line is parsed with the
names of its own file's header. Parsing is a map-side expression over the
lines. The headers (one row per file) are stored first, so Spark knows their
size when it plans their join with the lines: while they are small they are
broadcast, and no line moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflows.functions.csvtext import is_decimal, missing_to_null, normalize_name, split_fields
from odflows.functions.once import with_computed
from odflows.sources.tables import materialize

ORIGIN = "state_of_last_residence"
DESTINATION = "state_of_enumeration"
PERSONS = "persons"
REASON = "reason_for_migration"
REQUIRED = sorted([ORIGIN, DESTINATION, PERSONS])

# Fields that are read, with their normalised header names.
FIELDS = {"origin": ORIGIN, "destination": DESTINATION, "reason": REASON, "persons": PERSONS,
          "males": "males", "females": "females"}

# Reasons that count as work-related moves, compared after lower-casing, untrimmed.
WORK_REASONS = ["work/employment", "business", "employment", "work"]

MIGRATION_COLUMNS = ["source_file", "line_no", "origin", "destination", "reason",
                     "persons", "males", "females"]


def file_headers(lines: DataFrame, every_file: bool = True) -> DataFrame:
    """One row per source file with its normalised header and whether it is accepted.

    A file is accepted when its header has the three required names and no name
    twice. With `every_file`, files whose first line is missing are listed too,
    with a null header, and are rejected.
    """
    first = (lines.filter(F.col("line_no") == 1)
             .groupBy("source_file")
             .agg(F.min_by("line", "line_id").alias("header_line")))
    if every_file:
        first = lines.select("source_file").distinct().join(first, "source_file", "left")
    header = F.transform(split_fields(F.col("header_line")), normalize_name)
    required = F.array(*[F.lit(n) for n in REQUIRED])
    h = F.col("header")
    return (first
            .withColumn("header", F.when(F.col("header_line").isNotNull(), header))
            .withColumn("missing", F.filter(required, lambda n: ~F.coalesce(F.array_contains(h, n), F.lit(False))))
            .withColumn("duplicated", F.array_sort(F.array_distinct(
                F.filter(h, lambda n: F.size(F.filter(h, lambda m: m == n)) > 1))))
            .withColumn("duplicated", F.coalesce("duplicated", F.array().cast("array<string>")))
            .withColumn("accepted", (F.size("missing") == 0) & (F.size("duplicated") == 0) & h.isNotNull())
            .withColumn("has_reason", F.coalesce(F.array_contains(h, REASON), F.lit(False)))
            .drop("header_line"))


def header_positions(lines: DataFrame) -> DataFrame:
    """One row per file with a header: whether it is accepted, and where the columns that are read stand (0: absent)."""
    return file_headers(lines, every_file=False).select(
        "source_file", F.size("header").alias("width"), "accepted", "has_reason",
        *[F.coalesce(F.array_position("header", n), F.lit(0)).cast("int").alias(f"at_{k}")
          for k, n in FIELDS.items()])


def parse_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every data line of every file, parsed with its file's header.

    `headers` are the stored `header_positions` of the lines, by default worked out and stored here.

    `status` is null for a loadable line and otherwise the first reason that
    applies: 'file_rejected', 'field_count' or 'not_numeric'. Lines that are
    empty, or the header itself, are not data lines and are left out.
    """
    # Column positions are looked up once per file, in the header table (one row per file). The join
    # is left to Spark: a stored table's size is known, so it is broadcast when small, and otherwise
    # joined with skew splitting. A join planned before the size is known would first move all lines
    # by file, and a file holding most lines would fill one task.
    headers = materialize(header_positions(lines), "census-headers") if headers is None else headers
    data = lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))
    joined = (data.join(headers, "source_file", "left")
              .withColumn("accepted", F.coalesce("accepted", F.lit(False)))
              .withColumn("has_reason", F.coalesce("has_reason", F.lit(False))))
    split = with_computed(joined, fields=split_fields(F.col("line")))

    def field(k: str):
        pos = F.col(f"at_{k}")
        return F.when(pos > 0, missing_to_null(F.try_element_at(F.col("fields"), pos)))

    texts = {k: field(k) for k in FIELDS}
    numeric_ok = F.lit(True)
    for k in ("persons", "males", "females"):
        numeric_ok = numeric_ok & (texts[k].isNull() | is_decimal(texts[k]))
    status = (F.when(~F.col("accepted"), "file_rejected")
              .when(~F.coalesce(F.size("fields") == F.col("width"), F.lit(False)), "field_count")
              .when(~numeric_ok, "not_numeric"))
    parsed = with_computed(
        split.select("line_id", "source_file", "line_no", "line", "accepted", "has_reason", "fields",
                     *[f"at_{k}" for k in FIELDS], "width"),
        status=status, origin=texts["origin"], destination=texts["destination"], reason=texts["reason"],
        persons=texts["persons"].try_cast("double"), males=texts["males"].try_cast("double"),
        females=texts["females"].try_cast("double"))
    return parsed.select("line_id", "source_file", "line_no", "line", "accepted", "has_reason", "status",
                         "origin", "destination", "reason", "persons", "males", "females")


def census_scan(lines: DataFrame) -> DataFrame:
    """Typed migration cells: one row per loadable data line."""
    return (parse_lines(lines).filter(F.col("status").isNull())
            .select(*MIGRATION_COLUMNS))


def census_reject_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded, with the first reason that applies."""
    return (parse_lines(lines).filter(F.col("status").isNotNull())
            .select("line_id", "source_file", "line_no", "line", F.col("status").alias("reason")))


def is_work(reasons: list[str] | None = None) -> F.Column:
    """Whether a parsed line is a loadable, work-related move.

    In files with a reason column the lower-cased (untrimmed) reason must be one
    of `reasons`; a null reason is dropped. Files without that exact column keep
    every row.
    """
    reasons = WORK_REASONS if reasons is None else reasons
    named = F.coalesce(F.lower(F.col("reason")).isin(reasons), F.lit(False))
    return F.col("status").isNull() & (~F.col("has_reason") | named)


def work_filter(parsed: DataFrame, reasons: list[str] | None = None) -> DataFrame:
    """Keep work-related moves of loadable lines."""
    return parsed.filter(is_work(reasons))


def load_work_migration(lines: DataFrame, reasons: list[str] | None = None) -> DataFrame:
    """The migration rows the flow job reads: loadable, work-related census cells."""
    return work_filter(parse_lines(lines), reasons).select(*MIGRATION_COLUMNS)


REJECT_COLUMNS = ["line_id", "source_file", "line_no", "line", "reason"]


def store_lines(parsed: DataFrame, path: str, reasons: list[str] | None = None) -> None:
    """Write parsed lines below `path` in one pass: work moves to `outcome=loaded`, bad lines to `outcome=rejected`.

    Loadable lines that are no work moves are left out.
    """
    rejected = F.col("status").isNotNull()
    (parsed.select("line_id", "source_file", "line_no", F.when(rejected, F.col("line")).alias("line"), "status",
                   "origin", "destination", "reason", "persons", "males", "females",
                   F.when(rejected, "rejected").when(is_work(reasons), "loaded").alias("outcome"))
     .where("outcome is not null").write.mode("overwrite").partitionBy("outcome").parquet(path))


def _stored_lines(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    schema = ("line_id bigint, source_file string, line_no int, line string, status string, origin string, "
              "destination string, reason string, persons double, males double, females double, outcome string")
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome)


def stored_migration(spark: SparkSession, path: str) -> DataFrame:
    """The migration rows that `store_lines` left at `path`."""
    return _stored_lines(spark, path, "loaded").select(*MIGRATION_COLUMNS)


def stored_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines that `store_lines` left at `path`."""
    return _stored_lines(spark, path, "rejected").select(*REJECT_COLUMNS[:-1], F.col("status").alias("reason"))


def census_file_validation(lines: DataFrame, reasons: list[str] | None = None) -> DataFrame:
    """Per file: normalised header, missing and repeated names, and line counts."""
    reasons = WORK_REASONS if reasons is None else reasons
    parsed = parse_lines(lines)
    keep = ~F.col("has_reason") | F.coalesce(F.lower(F.col("reason")).isin(reasons), F.lit(False))
    counts = (parsed.groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("data_lines"),
                   F.count(F.when(F.col("status").isNotNull(), 1)).alias("rejected_lines"),
                   F.count(F.when(F.col("status").isNull() & keep, 1)).alias("work_lines")))
    zero = F.lit(0).cast("bigint")
    return (file_headers(lines).join(counts, "source_file", "left")
            .select("source_file", "header", "missing", "duplicated", "accepted", "has_reason",
                    F.coalesce("data_lines", zero).alias("data_lines"),
                    F.coalesce("rejected_lines", zero).alias("rejected_lines"),
                    F.coalesce("work_lines", zero).alias("work_lines")))


def reason_mix_by_destination(lines: DataFrame, reasons: list[str] | None = None) -> DataFrame:
    """Persons per destination and stated reason, before the work filter."""
    reasons = WORK_REASONS if reasons is None else reasons
    key = F.lower(F.col("reason"))
    return (census_scan(lines).filter(F.col("destination").isNotNull())
            .withColumn("reason_key", key)
            .groupBy("destination", "reason_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("persons"), F.lit(0.0)).alias("persons"))
            .withColumn("work", F.coalesce(F.col("reason_key").isin(reasons), F.lit(False))))


def census_file_drift(lines: DataFrame) -> DataFrame:
    """Per file, how its header and reasons differ from those of the files with the most common header.

    Usual reasons are those of more than half of these files. Files without a header
    lack every column; without any header at all, no column or reason is usual.
    """
    none = F.array().cast("array<string>")
    reasons = (census_scan(lines).filter(F.col("reason").isNotNull())
               .groupBy("source_file").agg(F.collect_set("reason").alias("reasons")))
    files = (file_headers(lines).select("source_file", "header").join(reasons, "source_file", "left")
             .withColumn("reasons", F.coalesce("reasons", none)))
    common = (files.filter(F.col("header").isNotNull()).groupBy("header").agg(F.count(F.lit(1)).alias("files"))
              .orderBy(F.desc("files"), "header").limit(1).select(F.col("header").alias("common"), "files"))
    usual = (files.join(common, F.col("header") == F.col("common"))
             .select("files", F.explode("reasons").alias("reason"))
             .groupBy("reason").agg(F.count(F.lit(1)).alias("n"), F.first("files").alias("files"))
             .filter(F.col("n") * 2 > F.col("files"))
             .agg(F.collect_list("reason").alias("usual")))
    expected = usual.join(common, F.lit(True), "left")  # one row each

    def lacking(names: str, others: str):
        return F.array_sort(F.array_except(F.coalesce(names, none), F.coalesce(others, none)))

    return files.crossJoin(expected).select(
        "source_file", "header", F.coalesce(F.col("header") == F.col("common"), F.lit(False)).alias("same_header"),
        lacking("common", "header").alias("missing_columns"), lacking("header", "common").alias("extra_columns"),
        lacking("reasons", "usual").alias("new_reasons"), lacking("usual", "reasons").alias("missing_reasons"))
