"""Exact decimal ratios for share features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column, scale: int = 6) -> Column:
    """numerator / denominator as decimal(38, scale), rounded half up.

    Both sides are integers (quantities, weights and their sums); they are
    widened to decimal(38, 0) so the quotient is rounded once, at ``scale``.
    A zero or null denominator gives null instead of an error.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    return F.try_divide(n, d).cast(f"decimal(38,{scale})")
