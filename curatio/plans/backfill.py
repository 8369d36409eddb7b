"""Feeds replayed month by month, as they were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio.functions.json_text import STATUS_BLANK
from curatio.operators.curate import curate_table
from curatio.operators.quality import run_suite_by
from curatio.plans import retail
from curatio.plans.feeds import parse_feed, read_feed, union_all
from curatio.sources.checkpoints import materialize
from curatio.sources.snapshots import write_snapshot


def backfill(spark: SparkSession, landing: str, run_ts, root: str) -> DataFrame:
    """Publish a snapshot of each curated table for each month whose lines pass its suite.

    A month's run takes the lines that landed in it. All months of a feed are parsed,
    curated and checked together; only the snapshots are written one by one, oldest
    first, under ``root``. A month that is empty or fails writes none, so readers keep
    the one before. The checks of all months are stored at ``<root>/checks/<table>``.

    Returns one row per month found in any feed and table: ``month, table, lines,
    valid, quarantined, rows, failed_checks, outcome, serving_month``.
    """
    ledgers = [_backfill_feed(parse_feed(read_feed(spark, landing, feed), feed), feed, run_ts, root) for feed in retail.FEEDS]
    found = materialize(union_all(ledgers))
    tables = spark.createDataFrame([(spec.table,) for spec in retail.FEEDS.values()], "table string")
    calendar = found.select("month").distinct().crossJoin(F.broadcast(tables))  # months times five
    counts = ["lines", "valid", "quarantined", "rows", "failed_checks"]
    so_far = Window.partitionBy("table").orderBy("month")
    published = F.when(F.col("outcome") == "published", F.col("month"))
    return (
        calendar.join(found, ["month", "table"], "left")
        .fillna(0, counts)
        .fillna("empty", ["outcome"])
        .withColumn("serving_month", F.last(published, ignorenulls=True).over(so_far))
        .select("month", "table", *[F.col(c).cast("bigint").alias(c) for c in counts], "outcome", "serving_month")
    )


def _backfill_feed(parsed: DataFrame, feed: str, run_ts, root: str) -> DataFrame:
    """The ledger of one feed, for the months in which it has lines."""
    spec = retail.FEEDS[feed]
    month = F.date_format("landed_at", "yyyy-MM").alias("month")
    rejected = (F.col("status") != STATUS_BLANK) & ~F.col("valid")
    lines = parsed.groupBy(month).agg(
        F.count("*").alias("lines"), F.count_if("valid").alias("valid"), F.count_if(rejected).alias("quarantined")
    )
    curated = materialize(curate_table(parsed.where("valid").select(month, "record.*"), run_ts))
    checks = run_suite_by(curated, retail.SUITES[spec.table], "month")
    checks = curated.sparkSession.read.parquet(write_snapshot(checks, f"{root}/checks", spec.table))
    verdicts = checks.groupBy("month").agg(F.max("element_count").alias("rows"), F.count_if(~F.col("success")).alias("failed_checks"))
    outcome = F.when(F.col("failed_checks") > 0, "failed").when(F.col("rows") > 0, "published").otherwise("empty")
    ledger = materialize(lines.join(verdicts, "month", "left").fillna(0).withColumn("outcome", outcome))
    for row in ledger.where("outcome = 'published'").select("month").orderBy("month").collect():
        write_snapshot(curated.where(F.col("month") == row["month"]).drop("month"), root, spec.table, row["month"])
    return ledger.withColumn("table", F.lit(spec.table))
