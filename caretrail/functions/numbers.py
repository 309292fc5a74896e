"""Exact decimal rounding of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """Exact mean ``total / count`` of integers, rounded half away from zero to ``digits`` places.

    Computed in 38-digit decimal integer arithmetic, so no binary rounding error creeps in
    (``avg`` followed by ``round`` can turn 1.005 into 1.00 or 1.01 depending on the engine).
    """
    scale = 10**digits
    s = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    # Integral division: a decimal quotient would be rounded to a few places before the floor.
    magnitude = F.call_function("div", F.abs(s) * (2 * scale) + n, n * 2)
    return (F.signum(s) * magnitude / F.lit(scale)).cast("double")
