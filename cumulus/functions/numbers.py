"""Exact arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Integer division rounded down, exact on longs (``a div b`` for b > 0)."""
    n = numerator.cast("long")
    d = denominator.cast("long")
    return ((n - F.pmod(n, d)).cast("decimal(38,0)") / d).cast("long")


def half_up_ratio(numerator: Column, denominator: Column, factor: int = 1,
                  scale: int = 2, precision: int = 18) -> Column:
    """``round(factor * numerator / denominator, scale)``, half away from zero.

    Computed on integers, as ``floor((2 * u * n + d) / (2 * d))`` with
    ``u = factor * 10^scale``, so no intermediate rounding can move a value
    across a half.  Inputs are non-negative whole numbers; a zero or NULL
    denominator gives NULL.
    """
    unit = factor * 10 ** scale
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = floor_div(n * (2 * unit) + d, d * 2)
    value = (scaled.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)
