"""Projections and filters: prefixing, renaming, selecting, list filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_prefix(table: str) -> str:
    """Capitalised table name less its last letter ('sales' -> 'Sale')."""
    return table[:1].upper() + table[1:-1]


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name, e.g. Quantity -> SaleQuantity."""
    return df.toDF(*[prefix + c for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns named in ``mapping``; others stay."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep ``columns`` in the given order."""
    return df.select(*columns)


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``."""
    return df.where(F.col(column).isin(*list(values)))
