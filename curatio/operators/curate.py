"""Curation steps for any DataFrame: load stamp, null fill, rounding, dedupe.

Each step is a single projection (or one aggregation for the dedupe), so a
chain of them compiles to one narrow stage followed by one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_TIMESTAMP = "CreatedTimeStamp"

# Default fill value per column type. Strings are left alone: an unknown
# text stays unknown rather than turning into a placeholder.
DEFAULT_FILLS: dict[type, object] = {
    T.LongType: 0,
    T.IntegerType: 0,
    T.DoubleType: 0.0,
    T.BooleanType: False,
}


def timestamp_literal(ts) -> Column:
    """A zone-less timestamp literal from a datetime or ISO text."""
    if isinstance(ts, dt.datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(ts)).cast("timestamp_ntz")


def add_load_timestamp(df: DataFrame, run_ts, column: str = LOAD_TIMESTAMP) -> DataFrame:
    """Stamp every row with one run timestamp (zone-less)."""
    return df.withColumn(column, timestamp_literal(run_ts))


def fill_nulls_by_type(df: DataFrame, fills: dict[type, object] | None = None) -> DataFrame:
    """Replace nulls by a per-type default in one projection.

    Unlike ``DataFrame.fillna`` this never touches NaN, which is a value.
    """
    fills = DEFAULT_FILLS if fills is None else fills
    cols = []
    for field in df.schema.fields:
        default = fills.get(type(field.dataType))
        if default is None:
            cols.append(F.col(field.name))
        else:
            cols.append(F.coalesce(F.col(field.name), F.lit(default).cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def round_half_away(x: Column, places: int) -> Column:
    """round(x * 10^places) / 10^places in double arithmetic, halves away from zero.

    Scaling first means 1.005 (stored as 1.00499...) gives 1.0, as plain
    double arithmetic does.
    """
    scale = float(10**places)
    return F.round(x * F.lit(scale)) / F.lit(scale)


def round_floats(df: DataFrame, places: int = 2) -> DataFrame:
    """Round every double column to ``places`` decimals."""
    cols = [
        round_half_away(F.col(f.name), places).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; rows sharing a key but differing elsewhere stay.

    Spark plans this as a partial aggregate before the shuffle, so repeated
    rows collapse on the map side even when one row is very frequent.
    """
    return df.distinct()


def curate_table(df: DataFrame, run_ts, fills: dict[type, object] | None = None, places: int = 2) -> DataFrame:
    """Stamp, fill nulls, round doubles and dedupe, in that order.

    The order matters: rows made equal by filling or rounding collapse.
    """
    return (
        df.transform(add_load_timestamp, run_ts)
        .transform(fill_nulls_by_type, fills)
        .transform(round_floats, places)
        .transform(dedupe_rows)
    )
