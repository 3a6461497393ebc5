"""Strict parsing of texts that must be one JSON object."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The text as a VARIANT if all of it is one JSON object, else null.

    Spark's parser ignores what follows the first value, so the text is parsed as the first
    element of an array that ends with the text's own hash: only if the hash comes second is the
    text one value. Where an object repeats a name, the last value counts. Spark refuses such
    objects unless a setting allows them; it is turned on here, so that the result doesn't
    depend on the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    only = F.get(F.transform(F.array(array), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, "$[0]", "variant"))), 0)
    return F.when(text.rlike(r"\A[ \t\n\r]*\{") & text.rlike(r"\}[ \t\n\r]*\z"), only)
