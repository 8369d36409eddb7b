"""Reports over the curated tables of one run: quality suites, duplicate keys,
orphan sales, the full-refresh ABT rows, country totals and daily series.

All inputs are the curated tables for one run timestamp, computed lazily
from the landed feeds, so each report is one Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.functions.dates import parse_order_date
from curatio.operators.quality import gate_summary, run_suite
from curatio.plans import abt as abt_plan
from curatio.plans import retail
from curatio.plans.feeds import curate_feed, union_all
from curatio.sources.checkpoints import materialize


def curated_tables(spark: SparkSession, root: str, run_ts, materialized: bool = True) -> dict[str, DataFrame]:
    """Curated rows of the five feeds, keyed by table name.

    By default each table is checkpointed once, so reports that read a table
    several times (suites, joins, scalar subqueries) parse its feed once.
    """
    tables = {spec.table: curate_feed(spark, root, spec.feed, run_ts) for spec in retail.FEEDS.values()}
    if materialized:
        tables = {name: materialize(df) for name, df in tables.items()}
    return tables


def full_refresh_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """ABT rows from curated tables (joins, prefixes, totals and features)."""
    return abt_plan.analytics_base_table(
        tables["sales"], tables["products"], tables["orders"], tables["customers"], tables["countries"]
    )


def curated_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Check rows of the five curated tables' suites (100 checks)."""
    return union_all([run_suite(tables[t], retail.SUITES[t]) for t in retail.CURATED_TABLES])


def abt_quality_report(abt: DataFrame) -> DataFrame:
    """Check rows of the ABT suite (79 checks)."""
    return run_suite(abt, retail.SUITES["abt"])


def quality_gate(results: DataFrame) -> DataFrame:
    """Per table: checks, failed, passed and publishable (ABT needs all five)."""
    return gate_summary(results, {"abt": list(retail.CURATED_TABLES)})


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values found in two or more curated rows, per table and key column."""
    keys = [
        ("sales", "SaleId"),
        ("orders", "OrderId"),
        ("customers", "CustomerId"),
        ("products", "ProductId"),
        ("products", "Name"),
        ("countries", "Country"),
    ]
    frames = []
    for table, column in keys:
        counted = (
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
        )
        frames.append(
            counted.select(
                F.lit(table).alias("table"),
                F.lit(column).alias("column"),
                F.col(column).cast("string").alias("value"),
                F.col("rows").cast("bigint"),
            )
        )
    return union_all(frames)


def orphan_sales(tables: dict[str, DataFrame]) -> DataFrame:
    """Curated sales with a missing product, order, buyer or buyer's country.

    Dimension lookups are first reduced to one flag row per key (customer,
    then order), so the sales fact is joined twice - to product ids and to
    order flags - and a sale is never multiplied by the rows it matches.
    """
    sales = tables["sales"]
    product_ids = tables["products"].select(F.col("ProductId").alias("_pid")).distinct()
    country_codes = tables["countries"].select(F.col("Country").alias("_country")).distinct()
    customer_flags = (
        tables["customers"]
        .select(F.col("CustomerId").alias("_cid"), F.col("Country").alias("_country"))
        .join(country_codes.withColumn("_known", F.lit(True)), "_country", "left")
        .groupBy("_cid")
        .agg(F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("_cust_country"))
    )
    order_flags = (
        tables["orders"]
        .select(F.col("OrderId").alias("_oid"), F.col("CustomerId").alias("_cid"))
        .join(customer_flags, "_cid", "left")
        .groupBy("_oid")
        .agg(
            F.max(F.col("_cust_country").isNotNull()).alias("_has_customer"),
            F.max(F.coalesce(F.col("_cust_country"), F.lit(False))).alias("_has_country"),
        )
    )
    flagged = (
        sales.join(product_ids.withColumn("_has_product", F.lit(True)), sales["ProductId"] == F.col("_pid"), "left")
        .drop("_pid")
        .join(order_flags, F.col("OrderId") == F.col("_oid"), "left")
        .drop("_oid")
    )
    has_order = F.col("_has_customer").isNotNull()
    has_customer = F.coalesce(F.col("_has_customer"), F.lit(False))
    missing = F.array_compact(
        F.array(
            F.when(F.col("_has_product").isNull(), F.lit("product")),
            F.when(~has_order, F.lit("order")),
            F.when(has_order & ~has_customer, F.lit("customer")),
            F.when(has_order & has_customer & ~F.col("_has_country"), F.lit("country")),
        )
    )
    out = flagged.select("SaleId", "OrderId", "ProductId", "Quantity", missing.alias("missing"))
    return out.where(F.size("missing") > 0)


def country_currency_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Quantity per buyer country and currency over the joined rows."""
    joined = abt_plan.join_snowflake(
        tables["sales"], tables["products"], tables["orders"], tables["customers"], tables["countries"]
    )
    return abt_plan.country_currency_totals(joined)


def daily_country_quantity(abt: DataFrame) -> DataFrame:
    """Daily quantity and rows per buyer country, from the ABT rows."""
    day = parse_order_date(F.col("OrderDate"))
    return (
        abt.groupBy("CountryName", day.alias("order_date"))
        .agg(F.sum("SaleQuantity").alias("quantity"), F.count(F.lit(1)).alias("sales"))
        .select("CountryName", "order_date", F.col("quantity").cast("bigint"), F.col("sales").cast("bigint"))
    )
