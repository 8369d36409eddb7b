"""The analytics base table (ABT): one row per sale joined to its product,
order, buyer and buyer's country, with four share and ratio features.

Plan shape. The order branch (orders -> customers -> countries) is joined
first: it is several times narrower than the sales fact, so the wide fact is
shuffled once, on OrderId, instead of once per dimension. Small
dimensions are broadcast if Spark finds them small as the query runs. Country
totals are a partial aggregate over the joined rows. Grand and main-currency totals are scalar
subqueries over the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.functions.numeric import ratio
from curatio.operators.features import grand_and_subset_total, group_totals, pair_group_totals
from curatio.operators.joins import left_join
from curatio.operators.model import prefix_columns, rename_columns
from curatio.plans import retail

TOTAL = "TotalSaleQuantityPerCountry"


def join_snowflake(
    sales: DataFrame, products: DataFrame, orders: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Prefixed, left-joined rows of the five curated tables."""
    s = rename_columns(prefix_columns(sales, "Sale"), retail.ABT_RENAMES)
    p = prefix_columns(products, "Product")
    o = prefix_columns(orders, "Order")
    c = prefix_columns(customers, "Customer")
    k = prefix_columns(countries, "Country")
    order_side = left_join(left_join(o, c, "OrderCustomerId", "CustomerCustomerId"), k, "CustomerCountry", "CountryCountry")
    return left_join(left_join(s, p, "SaleProductId", "ProductProductId"), order_side, "SaleOrderId", "OrderOrderId")


def country_totals(joined: DataFrame) -> DataFrame:
    """Quantity and joined rows per (CountryName, CountryCurrency)."""
    return group_totals(joined, ["CountryName", "CountryCurrency"], "SaleQuantity", total=TOTAL, rows="sales")


def add_share_features(joined: DataFrame, scale: int = 6, main_currencies=None) -> DataFrame:
    """The four features, then the 38 ABT columns in order."""
    main = retail.MAIN_CURRENCIES if main_currencies is None else main_currencies
    totals = country_totals(joined)
    overall = grand_and_subset_total(totals, TOTAL, "CountryCurrency", main)
    paired = pair_group_totals(joined, totals, "CountryName", TOTAL)
    q = F.col("SaleQuantity")
    with_features = paired.select(
        "*",
        ratio(F.col("ProductWeightGrams"), q, scale).alias(retail.FEATURE_WEIGHT_PER_QUANTITY),
        ratio(F.col(TOTAL), overall["grand"], scale).alias(retail.FEATURE_COUNTRY_SHARE),
        ratio(q, overall["subset"], scale).alias(retail.FEATURE_SHARE_OF_MAIN),
        ratio(q, F.col(TOTAL), scale).alias(retail.FEATURE_SHARE_OF_COUNTRY),
    )
    return with_features.select(*retail.ABT_COLUMNS)


def analytics_base_table(
    sales: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    countries: DataFrame,
    scale: int = 6,
    main_currencies=None,
) -> DataFrame:
    """Build the 38-column ABT from the five curated tables."""
    joined = join_snowflake(sales, products, orders, customers, countries)
    return add_share_features(joined, scale, main_currencies)


def country_currency_totals(joined: DataFrame, main_currencies=None, scale: int = 6) -> DataFrame:
    """Per buyer country and currency: total quantity, share of all, main flag, rows."""
    main = retail.MAIN_CURRENCIES if main_currencies is None else main_currencies
    totals = country_totals(joined)
    overall = grand_and_subset_total(totals, TOTAL, "CountryCurrency", main)
    return totals.select(
        "CountryName",
        "CountryCurrency",
        F.col(TOTAL).cast("decimal(38,6)").alias("total_quantity"),
        ratio(F.col(TOTAL), overall["grand"], scale).alias("share_of_total"),
        F.coalesce(F.col("CountryCurrency").isin(*main), F.lit(False)).alias("main"),
        F.col("sales").cast("bigint"),
    )
