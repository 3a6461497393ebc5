"""Evaluate an expensive expression once per row.

Predicate push-down substitutes projected expressions into filters, so a
filter on values derived from one parsed field can repeat the parse for every
reference. A generator is a barrier to that substitution: the expression is
computed inside `inline(array(struct(...)))`, and later operators see only its
output column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add each named expression as a column, computed exactly once per row."""
    keep = [c for c in df.columns if c not in exprs]
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
