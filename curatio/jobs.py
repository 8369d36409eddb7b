"""Runnable jobs: one function per job, each taking ``(spark, landing)``.

``landing`` is the folder holding the landed feed tables
(``sale_feed.parquet``, ``order_feed.parquet``, ...). Jobs that publish
(curation, full refresh, snapshots, upserts, history) write under the zone
root described in :mod:`curatio.plans.pipeline`. Every job returns a
DataFrame; read-only jobs return it lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.operators import profile as P
from curatio.operators.state import merge_latest
from curatio.plans import arrivals, feeds, hindsight, reports, retail
from curatio.plans.backfill import backfill
from curatio.plans.changes import write_history
from curatio.plans.feeds import parse_feed, read_feed
from curatio.plans.pipeline import (
    Zones,
    curate_country_feed,
    curate_customer_feed,
    curate_order_feed,
    curate_product_feed,
    curate_sale_feed,
    folder_id,
    full_refresh,
    latest_products_snapshot,
    now_utc,
    publish_products_snapshot,
    validation_history,
    zone_root,
)
from curatio.plans.replay import as_text, replay_feed
from curatio.sources.checkpoints import materialize
from curatio.sources.snapshots import (
    SnapshotNotFound,
    new_snapshot_id,
    read_latest_snapshot,
    read_quarantine_csv,
    write_quarantine_csv,
    write_snapshot,
)

__all__ = [
    "curate_sale_feed",
    "curate_order_feed",
    "curate_customer_feed",
    "curate_product_feed",
    "curate_country_feed",
    "full_refresh",
    "publish_products_snapshot",
    "latest_products_snapshot",
    "validation_history",
]


def _tables(spark: SparkSession, landing: str, run_ts=None) -> dict[str, DataFrame]:
    return reports.curated_tables(spark, landing, run_ts or now_utc())


def scan_json_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Status and raw top-level keys of every line of the five feeds."""
    return feeds.scan_json_lines(spark, landing)


def normalize_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Census of raw key spellings per feed and their normalised names."""
    return feeds.normalize_keys(spark, landing)


def validate_rows_strict(spark: SparkSession, landing: str) -> DataFrame:
    """Contract failures of every non-blank line of the four strict feeds."""
    return feeds.validate_rows_strict(spark, landing)


def validate_rows_lax(spark: SparkSession, landing: str) -> DataFrame:
    """Lax contract failures and coerced values of every non-blank country line."""
    return feeds.validate_rows_lax(spark, landing)


def split_valid_quarantine(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Per feed: blank, valid, quarantined and curated line counts."""
    return feeds.split_valid_quarantine(spark, landing, run_ts or now_utc())


def feed_file_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """Per delivered file: landing time, status counts, line-number range."""
    return feeds.feed_file_manifest(spark, landing)


def quarantine_report(spark: SparkSession, landing: str) -> DataFrame:
    """Every rejected line with its origin and reasons, written to the quarantine zone as CSV and read from there."""
    return quarantine_csv_round_trip(spark, landing).withColumn("reasons", F.split("reasons", ";"))


def quarantine_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Rejected lines per feed and reason with their share."""
    return feeds.quarantine_summary(spark, landing)


def curated_quality_report(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """The 100 checks of the five curated tables."""
    return reports.curated_quality_report(_tables(spark, landing, run_ts))


def abt_quality_report(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """The 79 checks of the ABT built from the curated feeds."""
    return reports.abt_quality_report(materialize(reports.full_refresh_rows(_tables(spark, landing, run_ts))))


def quality_gate(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Per table of one run: checks, failures and whether it may be published."""
    tables = _tables(spark, landing, run_ts)
    results = reports.curated_quality_report(tables).unionByName(
        reports.abt_quality_report(materialize(reports.full_refresh_rows(tables)))
    )
    return reports.quality_gate(results)


def duplicate_key_report(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Key values repeated across curated rows."""
    return reports.duplicate_key_report(_tables(spark, landing, run_ts))


def orphan_sales(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Curated sales with a missing product, order, buyer or country."""
    return reports.orphan_sales(_tables(spark, landing, run_ts))


def abt_rows(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """ABT rows built lazily from this run's curated feeds (no publishing)."""
    return reports.full_refresh_rows(_tables(spark, landing, run_ts))


def country_currency_totals(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Quantity per buyer country and currency with shares and main flag."""
    return reports.country_currency_totals(_tables(spark, landing, run_ts))


def daily_country_quantity(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Daily quantity per buyer country: the forecasting time series."""
    return reports.daily_country_quantity(abt_rows(spark, landing, run_ts))


def curated_column_profile(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Missing, distinct and min/max per column of the five curated tables."""
    tables = _tables(spark, landing, run_ts)
    frames = [P.column_summary(tables[t], t) for t in retail.CURATED_TABLES]
    return feeds.union_all(frames)


def heavy_hitter_products(spark: SparkSession, landing: str, run_ts=None, min_share: float = 0.01) -> DataFrame:
    """Products carrying at least ``min_share`` of curated sale rows."""
    sales = feeds.curate_feed(spark, landing, "sale_feed", run_ts or now_utc())
    return P.heavy_hitters(sales, "ProductId", min_share)


def late_order_lines(spark: SparkSession, landing: str, min_lag_days: int = 7) -> DataFrame:
    """Valid order lines landing more than ``min_lag_days`` after the order date."""
    return arrivals.late_order_lines(parse_feed(read_feed(spark, landing, "order_feed"), "order_feed"), min_lag_days)


def sales_awaiting_order(spark: SparkSession, landing: str) -> DataFrame:
    """Sales that landed before their order line, with the wait in hours."""
    sales = parse_feed(read_feed(spark, landing, "sale_feed"), "sale_feed")
    orders = parse_feed(read_feed(spark, landing, "order_feed"), "order_feed")
    return arrivals.sales_awaiting_order(sales, orders)


def sale_arrivals_by_month(spark: SparkSession, landing: str) -> DataFrame:
    """Lines, files and first/last landing per month of sale_feed arrivals."""
    return arrivals.monthly_arrivals(read_feed(spark, landing, "sale_feed"))


CUSTOMER_STATE_COLUMNS = ["CustomerId", "Active", "Name", "Address", "City", "Country", "Email", "landed_at"]


def customer_versions(parsed_customers: DataFrame) -> DataFrame:
    """Valid customer lines as versions: curated values plus landed_at and line_id."""
    fields = retail.CUSTOMERS.field_names
    return parsed_customers.where(F.col("valid")).select(
        *[F.col("record")[f].alias(f) for f in fields], "landed_at", "line_id"
    )


def customer_latest_state(spark: SparkSession, landing: str) -> DataFrame:
    """Merge valid customer lines into the stored customer state and return it.

    Each landing folder has a state of its own, a snapshot table under the zone root; each merge writes a
    new snapshot, so a failed merge leaves the previous state readable.
    """
    root = f"{zone_root(spark)}/state/{folder_id(landing)}"
    versions = customer_versions(parse_feed(read_feed(spark, landing, "customer_feed"), "customer_feed"))
    try:
        state = read_latest_snapshot(spark, root, "customers")
    except SnapshotNotFound:
        state = None
    merged = merge_latest(state, versions, "CustomerId", ["landed_at", "line_id"])
    path = write_snapshot(merged, root, "customers")
    return spark.read.parquet(path).select(*CUSTOMER_STATE_COLUMNS)


def change_history(spark: SparkSession, landing: str) -> DataFrame:
    """Every version of every record with the period in which it was valid."""
    return write_history(spark, landing, f"{zone_root(spark)}/history/{folder_id(landing)}")


def point_in_time_sales(spark: SparkSession, landing: str) -> DataFrame:
    """Every version of every sale with what was known of its order, product, customer and country when it arrived."""
    return hindsight.sales_as_known(spark, landing)


def product_demand_features(spark: SparkSession, landing: str) -> DataFrame:
    """Each product's daily quantity without gaps, with lags and the mean of the four weeks before."""
    return hindsight.product_demand(spark, landing)


def delivery_drift(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """How far the values of each delivered column moved from month to month."""
    return hindsight.delivery_drift(spark, landing, run_ts or now_utc())


def monthly_backfill(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """What a run for each landing month published, rejected or lacked, and which month readers see."""
    root = f"{zone_root(spark)}/backfill/{folder_id(landing)}-{new_snapshot_id()}"
    return backfill(spark, landing, run_ts or now_utc(), root)


def replay_quarantine(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Every rejected line of the four strict feeds, checked again more leniently, with the record it yields."""
    run_ts, run_id, frames = run_ts or now_utc(), new_snapshot_id(), []
    for feed in feeds.STRICT_FEEDS:
        parsed = parse_feed(read_feed(spark, landing, feed), feed)
        curated = materialize(feeds.curate_parsed(parsed, feed, run_ts))
        lines = replay_feed(parsed, curated, feed, run_ts, zones(spark), run_id).lines
        values = as_text("record", feed).alias("values")
        frames.append(lines.select("feed", "line_id", "recovered", "errors", values, "is_new"))
    return feeds.union_all(frames)


def quarantine_csv_round_trip(spark: SparkSession, landing: str) -> DataFrame:
    """Every rejected line as a reader of the quarantine CSV files finds it."""
    run_id, frames = new_snapshot_id(), []
    for feed in feeds.ALL_FEEDS:
        rejected = feeds.quarantine_parsed(parse_feed(read_feed(spark, landing, feed), feed))
        frames.append(read_quarantine_csv(spark, write_quarantine_csv(rejected, zones(spark).quarantine(feed, run_id))))
    return feeds.union_all(frames)


def zones(spark: SparkSession) -> Zones:
    """The output zones used by the publishing jobs of this session."""
    return Zones(zone_root(spark))
