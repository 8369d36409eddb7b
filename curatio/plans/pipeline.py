"""Publishing jobs: curate a feed end to end, and the full refresh.

A feed run
  1. parses and validates the landed lines (persisted: used twice),
  2. writes the rejected lines as CSV to the quarantine zone,
  3. curates the valid lines and stores them as Parquet in the shared checkpoint
     folder, so that what is checked is exactly what gets written and a lost
     executor never forces a re-parse,
  4. runs the table's expectation suite and stores the check rows,
  5. publishes a new snapshot only if every check passed and any row is valid,
  6. writes per-column profile metrics beside it.

The full refresh runs the five feeds, reads each published table back from
its latest complete snapshot (a table whose gate failed contributes its
curated rows of this run), builds the ABT, gates it on its own suite and on
all five feed gates, and publishes and profiles it.

Outputs live under a zone root: ``quarantine/``, ``curated/``,
``consumable/``, ``profiles/`` and ``quality/``. Jobs take the root as an
argument; the ``(spark, landing)`` entry points use the session setting
``spark.curatio.zoneRoot`` or else a folder inside the session's checkpoint
directory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.operators.profile import column_summary
from curatio.operators.quality import RESULT_SCHEMA, QualityGateError, run_suite
from curatio.plans import reports, retail
from curatio.plans.abt import analytics_base_table
from curatio.plans.feeds import curate_parsed, parse_feed, quarantine_parsed, read_feed
from curatio.plans.profiles import write_full_profile
from curatio.sources.checkpoints import checkpoint_dir, materialize
from curatio.sources.snapshots import (
    SnapshotNotFound,
    new_snapshot_id,
    read_latest_snapshot,
    write_quarantine_csv,
    write_snapshot,
)

log = logging.getLogger(__name__)

ZONE_ROOT_SETTING = "spark.curatio.zoneRoot"


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def zone_root(spark: SparkSession) -> str:
    """Root of the output zones for entry points that take no explicit root."""
    configured = spark.conf.get(ZONE_ROOT_SETTING, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "zones")


@dataclass(frozen=True)
class Zones:
    root: str

    def quarantine(self, feed: str, run_id: str) -> str:
        return f"{self.root}/quarantine/{feed}/run={run_id}"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def consumable(self) -> str:
        return f"{self.root}/consumable"

    @property
    def profiles(self) -> str:
        return f"{self.root}/profiles"

    @property
    def full_profiles(self) -> str:
        return f"{self.root}/profiles/full"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/quality/deliveries"

    @property
    def quality(self) -> str:
        return f"{self.root}/quality/checks"


@dataclass
class FeedRun:
    feed: str
    table: str
    curated: DataFrame
    checks: DataFrame
    failed: list = field(default_factory=list)
    snapshot: str | None = None
    quarantine: str | None = None
    profile: str | None = None

    @property
    def passed(self) -> bool:
        return not self.failed and self.snapshot is not None


def store_checks(checks: DataFrame, zones: Zones, run_id: str, run_ts) -> str:
    """Append one run's check rows to the validation history."""
    path = f"{zones.quality}/run={run_id}"
    checks.withColumn("run_ts", F.lit(str(run_ts)).cast("timestamp_ntz")).write.mode("errorifexists").parquet(path)
    return path


def read_validation_history(spark: SparkSession, zones: Zones) -> DataFrame:
    """Every stored check row with its run id and run timestamp."""
    return spark.read.parquet(zones.quality)


def _evaluate(spark: SparkSession, df: DataFrame, suite) -> tuple[DataFrame, list]:
    rows = run_suite(df, suite).collect()
    checks = spark.createDataFrame(rows, RESULT_SCHEMA)
    failed = [(r["rule"], r["column"], int(r["unexpected_count"])) for r in rows if not r["success"]]
    return checks, failed


def run_feed(
    spark: SparkSession,
    landing: str,
    feed: str,
    run_ts,
    zones: Zones,
    run_id: str,
    raise_on_failure: bool = False,
    allow_empty: bool = False,
) -> FeedRun:
    """Quarantine, curate, gate, publish and profile one landed feed."""
    return publish_feed(read_feed(spark, landing, feed), feed, run_ts, zones, run_id, raise_on_failure, allow_empty)


def publish_feed(
    landed: DataFrame,
    feed: str,
    run_ts,
    zones: Zones,
    run_id: str,
    raise_on_failure: bool = False,
    allow_empty: bool = False,
    full_profile: bool = False,
) -> FeedRun:
    """Quarantine, curate, gate, publish and profile landed lines of ``feed``.

    With ``full_profile``, a published table also gets all its profile tables
    (:mod:`curatio.plans.profiles`). They are written before the snapshot is,
    so a reader who finds a snapshot finds its profile.
    """
    spark = landed.sparkSession
    spec = retail.FEEDS[feed]
    checkpoint_dir(spark)
    parsed = parse_feed(landed, feed)
    # Only rejected lines are written as they came; the text of the others isn't kept.
    parsed = parsed.withColumn("line", F.when(~F.col("valid"), F.col("line"))).drop("keys", "entries")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = write_quarantine_csv(quarantine_parsed(parsed), zones.quarantine(feed, run_id))
        curated = materialize(curate_parsed(parsed, feed, run_ts))
    finally:
        parsed.unpersist()
    checks, failed = _evaluate(spark, curated, retail.SUITES[spec.table])
    store_checks(checks, zones, f"{run_id}-{spec.table}", run_ts)
    snapshot = None
    if curated.isEmpty() and not allow_empty:
        log.warning("%s has no valid row; nothing is published", feed)
    elif failed:
        log.warning("%s", QualityGateError(spec.table, failed))
    else:
        if full_profile:
            write_full_profile(curated, zones.full_profiles, spec.table, run_ts, run_id)
        snapshot = write_snapshot(curated, zones.curated, spec.table, run_id)
    profile = write_snapshot(column_summary(curated, spec.table), zones.profiles, spec.table, run_id)
    run = FeedRun(feed, spec.table, curated, checks, failed, snapshot, quarantine, profile)
    if failed and raise_on_failure:
        raise QualityGateError(spec.table, failed)
    return run


@dataclass
class RefreshRun:
    feeds: dict[str, FeedRun]
    abt: DataFrame
    checks: DataFrame
    failed: list
    snapshot: str | None = None
    profile: str | None = None

    @property
    def published(self) -> bool:
        return self.snapshot is not None


def run_full_refresh(
    spark: SparkSession, landing: str, run_ts, zones: Zones, run_id: str | None = None
) -> RefreshRun:
    """Curate the five feeds, then build, gate, publish and profile the ABT."""
    run_id = run_id or new_snapshot_id()
    feeds = {feed: run_feed(spark, landing, feed, run_ts, zones, run_id) for feed in retail.FEEDS}
    tables = {}
    for run in feeds.values():
        if run.snapshot:
            tables[run.table] = read_latest_snapshot(spark, zones.curated, run.table)
        else:
            tables[run.table] = run.curated
    return publish_abt(feeds, tables, run_ts, zones, run_id)


def publish_abt(
    feeds: dict[str, FeedRun], tables: dict[str, DataFrame], run_ts, zones: Zones, run_id: str, full_profile: bool = False
) -> RefreshRun:
    """Build the ABT from curated tables; publish and profile it if it and all feeds pass."""
    abt = materialize(
        analytics_base_table(
            tables["sales"], tables["products"], tables["orders"], tables["customers"], tables["countries"]
        )
    )
    checks, failed = _evaluate(abt.sparkSession, abt, retail.SUITES["abt"])
    store_checks(checks, zones, f"{run_id}-abt", run_ts)
    feeds_failed = [run.table for run in feeds.values() if not run.passed]
    snapshot = profile = None
    if failed or feeds_failed:
        log.warning("analytics base table not published: own failures %s, failed feeds %s", failed, feeds_failed)
    else:
        if full_profile:
            write_full_profile(abt, zones.full_profiles, "abt", run_ts, run_id)
        snapshot = write_snapshot(abt, zones.consumable, "abt", run_id)
        profile = write_snapshot(column_summary(abt, "abt"), zones.profiles, "abt", run_id)
    return RefreshRun(feeds, abt, checks, failed, snapshot, profile)


# ------------------------------------------------------------ entry points


def _feed_job(spark: SparkSession, landing: str, feed: str, run_ts=None) -> DataFrame:
    run_ts = run_ts or now_utc()
    run = run_feed(spark, landing, feed, run_ts, Zones(zone_root(spark)), new_snapshot_id())
    return run.curated


def curate_sale_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Curate sale_feed end to end; returns the curated rows."""
    return _feed_job(spark, landing, "sale_feed", run_ts)


def curate_order_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Curate order_feed end to end; returns the curated rows."""
    return _feed_job(spark, landing, "order_feed", run_ts)


def curate_customer_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Curate customer_feed end to end; returns the curated rows."""
    return _feed_job(spark, landing, "customer_feed", run_ts)


def curate_product_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Curate product_feed end to end; returns the curated rows."""
    return _feed_job(spark, landing, "product_feed", run_ts)


def curate_country_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Curate country_feed end to end; returns the curated rows."""
    return _feed_job(spark, landing, "country_feed", run_ts)


def full_refresh(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """The whole run; returns the ABT rows built from this run's curated tables."""
    run_ts = run_ts or now_utc()
    return run_full_refresh(spark, landing, run_ts, Zones(zone_root(spark))).abt


def folder_id(landing: str) -> str:
    """A short name for what is kept of one landing folder, apart from that of others."""
    return hashlib.sha256(landing.rstrip("/").encode()).hexdigest()[:16]


def publish_products_snapshot(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Publish curated products as a new snapshot and return the rows read back."""
    from curatio.plans.feeds import curate_feed

    run_ts = run_ts or now_utc()
    root = f"{zone_root(spark)}/catalogue/{folder_id(landing)}"
    path = write_snapshot(curate_feed(spark, landing, "product_feed", run_ts), root, "products")
    return spark.read.parquet(path)


def latest_products_snapshot(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """The newest complete products snapshot, publishing one first if none exists."""
    root = f"{zone_root(spark)}/catalogue/{folder_id(landing)}"
    try:
        return read_latest_snapshot(spark, root, "products")
    except SnapshotNotFound:
        publish_products_snapshot(spark, landing, run_ts)
        return read_latest_snapshot(spark, root, "products")


def validation_history(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Store this run's curated-table check rows, then read back every run's."""
    run_ts = run_ts or now_utc()
    zones = Zones(zone_root(spark))
    tables = reports.curated_tables(spark, landing, run_ts)
    rows = reports.curated_quality_report(tables).collect()
    store_checks(spark.createDataFrame(rows, RESULT_SCHEMA), zones, new_snapshot_id(), run_ts)
    return read_validation_history(spark, zones)
