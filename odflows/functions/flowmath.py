"""Route measures: the pressure index and the volume tier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Volume tier bounds, inclusive: 'high' from one million migrants, 'medium' from 300,000.
HIGH_FROM = 1_000_000
MEDIUM_FROM = 300_000


def round_half_even_2(x: Column) -> Column:
    """Round to two places the way numpy does: scale by 100, round half to even, scale back.

    rint works on the binary value, so 1/8 gives 0.12 and 23/40 gives 0.57.
    """
    return F.rint(x * 100.0) / 100.0


def pressure(migrants: Column, openings: Column) -> Column:
    """Migrants per opening at the destination, with one added to avoid division by zero."""
    return round_half_even_2(migrants.cast("double") / (openings + 1).cast("double"))


def volume_tier(migrants: Column, high: float = HIGH_FROM, medium: float = MEDIUM_FROM) -> Column:
    return (F.when(migrants >= high, "high")
            .when(migrants >= medium, "medium")
            .otherwise("low"))
