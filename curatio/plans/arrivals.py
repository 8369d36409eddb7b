"""Arrival-time reports: how late lines land relative to what they describe.

They size the waiting windows that streaming joins and incremental runs need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.functions.dates import parse_order_date


def late_order_lines(parsed_orders: DataFrame, min_lag_days: int = 7) -> DataFrame:
    """Valid order lines that landed more than ``min_lag_days`` after their order date."""
    valid = parsed_orders.where(F.col("valid"))
    order_date = parse_order_date(F.col("record")["Date"])
    lag = F.datediff(F.to_date(F.col("landed_at")), order_date)
    out = valid.select(
        "line_id",
        F.col("record")["OrderId"].alias("OrderId"),
        order_date.alias("order_date"),
        "landed_at",
        lag.cast("int").alias("lag_days"),
    )
    return out.where(F.col("order_date").isNotNull() & (F.col("lag_days") > F.lit(min_lag_days)))


def sales_awaiting_order(parsed_sales: DataFrame, parsed_orders: DataFrame) -> DataFrame:
    """Sales whose order had not landed when the sale landed, with the wait in hours."""
    sales = (
        parsed_sales.where(F.col("valid"))
        .select(F.col("record")["SaleId"].alias("SaleId"), F.col("record")["OrderId"].alias("OrderId"), "landed_at")
        .groupBy("SaleId", "OrderId")
        .agg(F.min("landed_at").alias("sale_landed"))
    )
    orders = (
        parsed_orders.where(F.col("valid"))
        .select(F.col("record")["OrderId"].alias("OrderId"), "landed_at")
        .groupBy("OrderId")
        .agg(F.min("landed_at").alias("order_landed"))
    )
    joined = sales.join(orders, "OrderId", "left")
    waiting = joined.where(F.col("order_landed").isNull() | (F.col("order_landed") > F.col("sale_landed")))
    wait = F.floor(
        (F.unix_micros(F.col("order_landed").cast("timestamp")) - F.unix_micros(F.col("sale_landed").cast("timestamp")))
        / F.lit(3_600_000_000)
    )
    return waiting.select("SaleId", "OrderId", "sale_landed", "order_landed", wait.cast("bigint").alias("wait_hours"))


def monthly_arrivals(landed: DataFrame) -> DataFrame:
    """Lines, distinct files and first/last landing per calendar month of landing."""
    month = F.date_format(F.col("landed_at"), "yyyy-MM")
    return (
        landed.groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("source_file").alias("files"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
        .select("month", F.col("lines").cast("bigint"), F.col("files").cast("bigint"), "first", "last")
    )
