"""How far the values of columns move from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.operators.as_of import running_sums
from curatio.sources.checkpoints import materialize


def distribution_drift(rows: DataFrame, period: str, named: Sequence[str], measured: Sequence[str]) -> DataFrame:
    """``period, column, previous, drift`` for each period with rows but the first, and each column.

    ``previous`` is the latest earlier period with rows. Drift lies between 0, where each
    value keeps its share of rows, and 1. For ``named`` columns it is the share of rows
    that would have to change their value (total variation). For ``measured`` ones, whose
    values have an order, it is the largest difference between the shares of rows up to
    any value (Kolmogorov-Smirnov). Nulls are a value of their own, the least one.
    """
    by_time = Window.orderBy("period")  # one row for each period
    sizes = materialize(
        rows.groupBy(F.col(period).alias("period"))
        .agg(F.count("*").alias("size"))
        .select("period", "size", *[F.lag(c).over(by_time).alias(f"previous_{c}") for c in ("period", "size")], F.lead("period").over(by_time).alias("next"))
    )
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("name"), F.lit(None).cast("double").alias("number")) for c in named]
    cells += [F.struct(F.lit(c).alias("column"), F.lit(None).cast("string").alias("name"), F.col(c).cast("double").alias("number")) for c in measured]
    value = ["column", "name", "number"]
    counts = rows.select(F.col(period).alias("period"), F.inline(F.array(*cells))).groupBy("period", *value).agg(F.count("*").alias("n"))
    # A count is compared twice: with the period before, and by the period after.
    uses = F.array(F.struct(F.col("period").alias("for"), F.lit(1).alias("now")), F.struct(F.col("next").alias("for"), F.lit(0).alias("now")))
    compared = (
        counts.join(sizes.select("period", F.inline(uses)), "period")
        .groupBy("for", *value)
        .agg(F.sum(F.col("n") * F.col("now")).alias("here"), F.sum(F.col("n") * (1 - F.col("now"))).alias("before"))
        .join(sizes.where("previous_period is not null").withColumnRenamed("period", "for"), "for")
    )
    difference = F.abs(F.col("here") / F.col("size") - F.col("before") / F.col("previous_size"))
    groups = ["for", "column", "previous_period"]
    moved = compared.where(F.col("column").isin(*named)).groupBy(*groups).agg(F.least(F.sum(difference) / 2, F.lit(1.0)).alias("drift"))
    if measured:
        up_to = running_sums(compared.where(F.col("column").isin(*measured)), ["for", "column"], "number", ["here", "before"])
        moved = moved.unionAll(up_to.groupBy(*groups).agg(F.max(difference).alias("drift")))
    return moved.select(F.col("for").alias(period), "column", F.col("previous_period").alias("previous"), "drift")
