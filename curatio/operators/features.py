"""Aggregations and share features.

Group totals are computed once with a partial (map-side) aggregate, so a
group holding a large share of the rows never lands whole in one task. The
grand and subset totals are one-row aggregates over those totals, attached
as scalar subqueries rather than by a cross join. Totals are paired back to
the rows by an equi-join, which Spark turns into a broadcast when it finds
the totals small as the query runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.numeric import ratio


def group_totals(df: DataFrame, keys: Sequence[str], value: str, total: str = "total", rows: str = "rows") -> DataFrame:
    """Sum of the integer ``value`` and row count per group; null keys form their own group.

    The sum is a decimal, which no number of 64-bit values overflows in practice.
    """
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("decimal(20,0)")).alias(total), F.count(F.lit(1)).alias(rows))


def grand_and_subset_total(totals: DataFrame, total: str, subset_column: str, subset_values: Sequence) -> Column:
    """Scalar struct(grand, subset): sum of all totals, and of those in the subset."""
    in_subset = F.col(subset_column).isin(*list(subset_values))
    return totals.agg(
        F.struct(
            F.sum(total).alias("grand"),
            F.sum(F.when(in_subset, F.col(total))).alias("subset"),
        )
    ).scalar()


def pair_group_totals(df: DataFrame, totals: DataFrame, key: str, total: str) -> DataFrame:
    """Left-join each row to every total of its non-null ``key``.

    Rows with a null key, or a key without totals, get a null total.
    """
    right = totals.where(F.col(key).isNotNull()).select(key, total)
    return df.join(right, on=key, how="left")


def column_ratio(df: DataFrame, name: str, numerator: str, denominator: str, scale: int = 6) -> DataFrame:
    """Add ``numerator / denominator`` as an exact decimal feature."""
    return df.withColumn(name, ratio(F.col(numerator), F.col(denominator), scale))
