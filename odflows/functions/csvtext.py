"""Parsing of comma separated text held one physical line per row.

Fields follow RFC 4180: a field is either quoted (doubled quotes inside) or a
run of characters without a comma. Everything is a native Spark expression, so
parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values read as missing, the default missing-value tokens of the pandas CSV reader.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]

# One field, preceded by its comma. A quoted field must end at a comma or at the
# end of the line; anything else is read as a plain field. Every match starts at
# a comma, so no character of the line is skipped. The repetitions never give back
# what they matched, so that long fields need no stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"$'

# An optional sign, digits and an optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of strings, quotes removed.

    Lines without a quote, the common case, take a plain split on commas.
    """
    plain = F.split(line, ",", -1)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)


def normalize_name(name: Column) -> Column:
    """Strip, lower-case, and turn each space into an underscore (runs are kept)."""
    stripped = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.replace(F.lower(stripped), F.lit(" "), F.lit("_"))


def missing_to_null(value: Column) -> Column:
    """Null for the missing-value tokens; any other text stays exactly as it is."""
    return F.when(value.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def is_decimal(value: Column) -> Column:
    return value.rlike(DECIMAL_PATTERN)
