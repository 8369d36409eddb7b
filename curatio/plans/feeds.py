"""Per-feed jobs: parse and validate landed lines, curate the valid ones,
quarantine the rest, and the line-level reports built on them.

Every function here returns a lazy DataFrame. Jobs that read several feeds
union per-feed plans; each feed's parse is a narrow stage, and the only
shuffles are the aggregations that the reports ask for.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio.functions.json_text import STATUS_BLANK, STATUS_OBJECT, normalize_key
from curatio.operators.contracts import apply_contract, read_plain_records
from curatio.operators.curate import curate_table, fill_nulls_by_type, round_floats
from curatio.plans.retail import FEEDS
from curatio.sources.json_lines import read_landed_table, scan_lines

STRICT_FEEDS = ["sale_feed", "order_feed", "customer_feed", "product_feed"]
ALL_FEEDS = ["sale_feed", "order_feed", "customer_feed", "product_feed", "country_feed"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def feed_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The landed table of ``feed`` under ``root``."""
    return read_landed_table(spark, feed_path(root, feed))


def parse_feed(landed: DataFrame, feed: str) -> DataFrame:
    """Scan and validate a feed's landed lines against its contract.

    Adds ``feed``, ``status``, ``keys``, ``entries``, ``errors``, ``valid``
    and ``record`` (the typed contract fields of valid lines). ``entries`` may be
    null where the line is valid.
    """
    contract = FEEDS[feed].contract
    scanned = scan_lines(landed, partial(read_plain_records, contract=contract))
    return apply_contract(scanned, contract).withColumn("feed", F.lit(feed))


def curate_parsed(parsed: DataFrame, feed: str, run_ts) -> DataFrame:
    """Curated rows of a parsed feed: valid records stamped, filled, rounded, deduped."""
    spec = FEEDS[feed]
    records = parsed.where(F.col("valid")).select(*[F.col("record")[f].alias(f) for f in spec.contract.field_names])
    return curate_table(records, run_ts)


def quarantine_parsed(parsed: DataFrame) -> DataFrame:
    """Rejected non-blank lines with their origin and every reason."""
    return parsed.where((F.col("status") != F.lit(STATUS_BLANK)) & ~F.col("valid")).select(
        "feed", "line_id", "source_file", "line_no", "line", F.col("errors").alias("reasons")
    )


def curate_feed(spark: SparkSession, root: str, feed: str, run_ts) -> DataFrame:
    """Curated rows of one landed feed for one run timestamp."""
    return curate_parsed(parse_feed(read_feed(spark, root, feed), feed), feed, run_ts)


def scan_json_lines(spark: SparkSession, root: str, feeds: list[str] | None = None) -> DataFrame:
    """Every line of the feeds with its status and top-level keys as written."""
    frames = []
    for feed in feeds or ALL_FEEDS:
        scanned = scan_lines(read_feed(spark, root, feed))
        frames.append(scanned.select(F.lit(feed).alias("feed"), "line_id", "status", "keys"))
    return union_all(frames)


def key_census(scanned: DataFrame, feed: str) -> DataFrame:
    """Distinct raw keys of one feed's object lines, normalised, with line counts."""
    contract = FEEDS[feed].contract
    keys = scanned.where(F.col("status") == F.lit(STATUS_OBJECT)).select(F.explode("keys").alias("raw_key"))
    counted = keys.groupBy("raw_key").agg(F.count(F.lit(1)).alias("lines"))
    normalized = normalize_key(F.col("raw_key"))
    return counted.select(
        F.lit(feed).alias("feed"),
        "raw_key",
        normalized.alias("normalized"),
        F.col("lines").cast("bigint"),
        normalized.isin(*contract.field_names).alias("in_contract"),
    )


def normalize_keys(spark: SparkSession, root: str, feeds: list[str] | None = None) -> DataFrame:
    """Census of raw key spellings per feed and the contract name each maps to."""
    return union_all([key_census(scan_lines(read_feed(spark, root, f)), f) for f in feeds or ALL_FEEDS])


def validate_rows_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of the strictly typed feeds with its failures."""
    frames = []
    for feed in STRICT_FEEDS:
        parsed = parse_feed(read_feed(spark, root, feed), feed)
        frames.append(
            parsed.where(F.col("status") != F.lit(STATUS_BLANK)).select("feed", "line_id", "valid", "errors")
        )
    return union_all(frames)


def validate_rows_lax(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank country line under the lax contract, with coerced values."""
    parsed = parse_feed(read_feed(spark, root, "country_feed"), "country_feed")
    return parsed.where(F.col("status") != F.lit(STATUS_BLANK)).select(
        "line_id",
        "valid",
        "errors",
        F.col("record")["Population"].alias("Population"),
        F.col("record")["Literacy"].alias("Literacy"),
    )


def _line_counts(parsed: DataFrame) -> list:
    non_blank = F.col("status") != F.lit(STATUS_BLANK)
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~non_blank).alias("blank"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(non_blank & ~F.col("valid")).alias("quarantined"),
    ]


def split_valid_quarantine(spark: SparkSession, root: str, run_ts) -> DataFrame:
    """Per feed: lines, blank, valid, quarantined, curated and duplicate valid rows.

    Each feed is parsed once: its lines are counted by their curated values.
    """
    frames = []
    for feed in ALL_FEEDS:
        parsed = parse_feed(read_feed(spark, root, feed), feed)
        blank = F.col("status") == F.lit(STATUS_BLANK)
        values = parsed.select("valid", blank.alias("blank"), "record.*").transform(fill_nulls_by_type).transform(round_floats)
        # Lines that are not valid have no values, so each kind of them is one group.
        groups = values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("n"))
        lines = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("n"))), F.lit(0)).cast("bigint")
        frames.append(
            groups.select(
                F.lit(feed).alias("feed"),
                lines(F.lit(True)).alias("lines"),
                lines(F.col("blank")).alias("blank"),
                lines(F.col("valid")).alias("valid"),
                lines(~F.col("blank") & ~F.col("valid")).alias("quarantined"),
                F.count_if("valid").cast("bigint").alias("curated"),
            )
        )
    out = union_all(frames)
    return out.withColumn("duplicate_valid", F.col("valid") - F.col("curated"))


def feed_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: landing time, line counts by status, line-number range."""
    frames = []
    for feed in ALL_FEEDS:
        parsed = parse_feed(read_feed(spark, root, feed), feed)
        per_file = parsed.groupBy("source_file").agg(
            F.max("landed_at").alias("landed_at"),
            *_line_counts(parsed),
            F.min("line_no").alias("min_line_no"),
            F.max("line_no").alias("max_line_no"),
        )
        frames.append(
            per_file.select(
                F.lit(feed).alias("feed"),
                "source_file",
                "landed_at",
                *[F.col(c).cast("bigint").alias(c) for c in ("lines", "blank", "valid", "quarantined")],
                F.col("min_line_no").cast("bigint"),
                F.col("max_line_no").cast("bigint"),
            )
        )
    return union_all(frames)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected raw line of the five feeds with origin and reasons."""
    return union_all([quarantine_parsed(parse_feed(read_feed(spark, root, f), f)) for f in ALL_FEEDS])


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per feed and reason, with their share of non-blank lines.

    Each line is parsed once and counted under every reason, and under null for the total.
    """
    frames = []
    for feed in ALL_FEEDS:
        parsed = parse_feed(read_feed(spark, root, feed), feed)
        non_blank = parsed.where(F.col("status") != F.lit(STATUS_BLANK))
        reasons = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("errors"))
        frames.append(non_blank.select(F.lit(feed).alias("feed"), F.explode(reasons).alias("reason")))
    counted = union_all(frames).groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("lines"))
    total = F.max(F.when(F.col("reason").isNull(), F.col("lines"))).over(Window.partitionBy("feed"))
    return (
        counted.withColumn("share", F.col("lines") / total.cast("double"))
        .where(F.col("reason").isNotNull())
        .select("feed", "reason", F.col("lines").cast("bigint"), "share")
    )
