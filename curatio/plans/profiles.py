"""The full profile of a published table, stored with its snapshot.

A profile is a set of tables, each a snapshot under the id of the table that it
describes: ``<root>/<part>/<table>/snapshot=<id>/``. The part ``metrics`` is in
long form, one row per column and metric, so that profiles of any tables and runs
can be read together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curatio.operators import profile as P
from curatio.operators.curate import timestamp_literal
from curatio.sources.snapshots import list_snapshots, write_snapshot

METRICS = "table string, run_ts timestamp_ntz, column string, metric string, value double"


def column_metrics(df: DataFrame) -> DataFrame:
    """``column, metric, value`` of every column: counts and shares of missing and
    distinct values; moments and quantiles of numeric columns; lengths and flaws of text."""
    quantiles = P.profile_quantiles(df)
    numeric = df.sparkSession.createDataFrame([(c,) for c in P.numeric_columns(df)], "column string")
    frames = [P.profile_columns(df)]
    if P.numeric_columns(df):
        frames += [P.profile_numeric(df), numeric.join(quantiles, "column", "left")]
    if P.string_columns(df):
        frames.append(P.profile_text(df))
    return reduce(DataFrame.unionAll, map(_melted, frames))


def _melted(metrics: DataFrame) -> DataFrame:
    """One row for each numeric field of each row."""
    names = [f.name for f in metrics.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType))]
    each = [F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")) for name in names]
    return metrics.select("column", F.inline(F.array(*each)))


def full_profile(df: DataFrame) -> dict[str, DataFrame]:
    """All profile tables of ``df`` by name. ``df`` is read many times, so it should be stored."""
    return {
        "metrics": column_metrics(df),
        "overview": P.profile_overview(df),
        "histograms": P.profile_histogram(df),
        "top_values": P.profile_top_values(df),
        "missing": P.profile_missing(df),
        "duplicates": P.profile_duplicates(df),
        "correlations": P.profile_correlations(df),
    }


def write_full_profile(df: DataFrame, root: str, table: str, run_ts, snapshot_id: str) -> None:
    """Store the profile of a table that is about to be published as ``snapshot_id``."""
    for part, rows in full_profile(df).items():
        if part == "metrics":
            rows = rows.select(F.lit(table).alias("table"), timestamp_literal(run_ts).alias("run_ts"), "*")
        write_snapshot(rows, f"{root}/{part}", table, snapshot_id)


def read_metrics(spark: SparkSession, root: str, tables: dict[str, str]) -> DataFrame:
    """The metrics of every published snapshot of ``tables``, which maps names to the roots of their snapshots.

    A profile whose table was never published, because the run ended in between, is left out.
    """
    folders = []
    for table, snapshots in tables.items():
        published = {name for name, _, complete in list_snapshots(spark, snapshots, table) if complete}
        stored = list_snapshots(spark, f"{root}/metrics", table)
        folders += [folder for name, folder, complete in stored if complete and name in published]
    if not folders:
        return spark.createDataFrame([], METRICS)
    return spark.read.schema(METRICS).parquet(*folders)
