"""The short profile beside each published table."""

import datetime as dt
from decimal import Decimal

from curatio.operators.profile import column_summary

SCHEMA = "id bigint, share double, price decimal(10,2), name string, active boolean, at timestamp_ntz, nothing bigint"
NOON = dt.datetime(2026, 5, 1, 12)


def test_columns_of_all_types(spark):
    rows = [
        (3, 0.5, Decimal("1.50"), "a", True, NOON, None),
        (3, float("nan"), None, "b", True, NOON, None),
        (-1, 1e-7, Decimal("1.50"), None, None, NOON, None),
    ]
    summary = column_summary(spark.createDataFrame(rows, SCHEMA), "things")
    assert {r["column"]: tuple(r)[2:] for r in summary.collect()} == {
        "id": (3, 0, 2, "-1", "3"),
        "share": (3, 1, 2, "0.0000001", "0.5"),
        "price": (3, 1, 1, None, None),
        "name": (3, 1, 2, None, None),
        "active": (3, 1, 1, None, None),
        "at": (3, 0, 1, None, None),
        "nothing": (3, 3, 0, None, None),
    }


def test_a_table_without_rows_has_all_its_columns(spark):
    summary = column_summary(spark.createDataFrame([], SCHEMA), "things")
    assert sorted(tuple(r) for r in summary.where("column in ('id', 'name')").collect()) == [
        ("things", "id", 0, 0, 0, None, None),
        ("things", "name", 0, 0, 0, None, None),
    ]


def test_no_row_is_repeated_for_each_column(spark):
    """Rows repeated whole for each column take most of the time of a wide table."""
    df = spark.createDataFrame([(1, 2.0)], "a bigint, b double")
    assert "Expand" not in column_summary(df, "things")._jdf.queryExecution().executedPlan().toString()
