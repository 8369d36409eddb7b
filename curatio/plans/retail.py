"""The retail model: five feeds, their row contracts, expectation suites,
column prefixes and the 38-column analytics base table (ABT).

Only this module knows the retail schemas; the operators it configures work
on any DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from curatio.operators.contracts import BOOLEAN, INTEGER, LAX_FLOAT, LAX_INTEGER, STRING, Contract, Field
from curatio.operators.curate import LOAD_TIMESTAMP
from curatio.operators.quality import Suite

# Nullable float measures of a country, in contract order.
COUNTRY_MEASURES = [
    "AreaSqMi",
    "PopDensityPerSqMi",
    "CoastlineCoastPerAreaRatio",
    "NetMigration",
    "InfantMortalityPer1000Births",
    "GDPPerCapita",
    "Literacy",
    "PhonesPer1000",
    "Arable",
    "Crops",
    "Other",
    "Climate",
    "Birthrate",
    "Deathrate",
    "Agriculture",
    "Industry",
    "Service",
]

SALES = Contract(
    "sales",
    (Field("SaleId", INTEGER), Field("OrderId", INTEGER), Field("ProductId", INTEGER), Field("Quantity", INTEGER)),
)
PRODUCTS = Contract(
    "products",
    (
        Field("ProductId", INTEGER),
        Field("Name", STRING),
        Field("ManufacturedCountry", STRING),
        Field("WeightGrams", INTEGER),
    ),
)
ORDERS = Contract("orders", (Field("OrderId", INTEGER), Field("CustomerId", INTEGER), Field("Date", STRING)))
CUSTOMERS = Contract(
    "customers",
    (
        Field("CustomerId", INTEGER),
        Field("Active", BOOLEAN),
        Field("Name", STRING),
        Field("Address", STRING),
        Field("City", STRING),
        Field("Country", STRING),
        Field("Email", STRING),
    ),
)
COUNTRIES = Contract(
    "countries",
    (
        Field("Country", STRING),
        Field("Currency", STRING),
        Field("Name", STRING),
        Field("Region", STRING),
        Field("Population", LAX_INTEGER),
        *[Field(m, LAX_FLOAT, nullable=True) for m in COUNTRY_MEASURES],
    ),
)


@dataclass(frozen=True)
class Feed:
    """A landed feed and the curated table it produces."""

    feed: str
    table: str
    contract: Contract
    prefix: str
    key: str


FEEDS: dict[str, Feed] = {
    "sale_feed": Feed("sale_feed", "sales", SALES, "Sale", "SaleId"),
    "order_feed": Feed("order_feed", "orders", ORDERS, "Order", "OrderId"),
    "customer_feed": Feed("customer_feed", "customers", CUSTOMERS, "Customer", "CustomerId"),
    "product_feed": Feed("product_feed", "products", PRODUCTS, "Product", "ProductId"),
    "country_feed": Feed("country_feed", "countries", COUNTRIES, "Country", "Country"),
}
TABLE_TO_FEED = {f.table: f for f in FEEDS.values()}

# The one column override after prefixing: the sale key keeps its own name.
ABT_RENAMES = {"SaleSaleId": "SaleId"}

# Joins from the sales fact outwards: (table, left key, right key).
SNOWFLAKE_JOINS = [
    ("products", "SaleProductId", "ProductProductId"),
    ("orders", "SaleOrderId", "OrderOrderId"),
    ("customers", "OrderCustomerId", "CustomerCustomerId"),
    ("countries", "CustomerCountry", "CountryCountry"),
]

# Currencies whose totals form the "main countries" denominator.
MAIN_CURRENCIES = ["USD", "GBP", "EUR"]

# Feature columns of the ABT, decimal(38, 6).
FEATURE_WEIGHT_PER_QUANTITY = "ProductWeightGramsPerSaleQuantity"
FEATURE_COUNTRY_SHARE = "CountryQuantityOverTotalQuantityPercentage"
FEATURE_SHARE_OF_MAIN = "QuantityOverMainCountriesQuantityPercentage"
FEATURE_SHARE_OF_COUNTRY = "QuantityOverTotalCountryQuantityPercentage"

# The 38 ABT columns in published order.
ABT_COLUMNS = [
    "SaleId",
    "SaleOrderId",
    "SaleProductId",
    "ProductName",
    "ProductManufacturedCountry",
    "CustomerName",
    "CustomerAddress",
    "CustomerCity",
    "CustomerCountry",
    "CustomerEmail",
    "CountryName",
    "CountryCurrency",
    "CountryRegion",
    "OrderDate",
    "CustomerActive",
    "CountryPopulation",
    "CountryAreaSqMi",
    "CountryPopDensityPerSqMi",
    "CountryCoastlineCoastPerAreaRatio",
    "CountryNetMigration",
    "CountryInfantMortalityPer1000Births",
    "CountryGDPPerCapita",
    "CountryLiteracy",
    "CountryPhonesPer1000",
    "CountryArable",
    "CountryCrops",
    "CountryClimate",
    "CountryBirthrate",
    "CountryDeathrate",
    "CountryAgriculture",
    "CountryIndustry",
    "CountryService",
    "ProductWeightGrams",
    "SaleQuantity",
    FEATURE_WEIGHT_PER_QUANTITY,
    FEATURE_COUNTRY_SHARE,
    FEATURE_SHARE_OF_MAIN,
    FEATURE_SHARE_OF_COUNTRY,
]


def _suite(table: str, columns: list[str], unique: list[str], lengths: dict[str, int]) -> Suite:
    return Suite(table=table, columns=tuple(columns), unique=tuple(unique), lengths=tuple(lengths.items()))


SUITES: dict[str, Suite] = {
    "sales": _suite("sales", SALES.field_names + [LOAD_TIMESTAMP], ["SaleId"], {}),
    "orders": _suite("orders", ORDERS.field_names + [LOAD_TIMESTAMP], ["OrderId"], {}),
    "customers": _suite("customers", CUSTOMERS.field_names + [LOAD_TIMESTAMP], ["CustomerId"], {"Country": 2}),
    "products": _suite(
        "products", PRODUCTS.field_names + [LOAD_TIMESTAMP], ["ProductId", "Name"], {"ManufacturedCountry": 2}
    ),
    "countries": _suite(
        "countries", COUNTRIES.field_names + [LOAD_TIMESTAMP], ["Country"], {"Country": 2, "Currency": 3}
    ),
    "abt": _suite("abt", ABT_COLUMNS, ["SaleId"], {"CountryCurrency": 3, "ProductManufacturedCountry": 2}),
}
CURATED_TABLES = ["sales", "orders", "customers", "products", "countries"]
