"""Landed JSON-lines feeds: read and classify raw lines.

A landed feed table has one row per delivered text line:
``line_id, source_file, line_no, line, landed_at``. The same shape can be
produced from delivered files with :func:`read_text_lines`, so that every
later step works the same on a landing table and on a folder of files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio.sources.snapshots import any_path
from curatio.sources.tables import read_parquet
from curatio.functions.json_text import (
    STATUS_OBJECT,
    clean_line,
    line_status,
    object_entries,
    parse_object,
    raw_keys,
)

LANDED_COLUMNS = ["line_id", "source_file", "line_no", "line", "landed_at"]
LANDED_SCHEMA = "line_id bigint, source_file string, line_no bigint, line string, landed_at timestamp_ntz"


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed feed table stored as Parquet (see :func:`read_parquet`)."""
    return read_parquet(spark, path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered JSON-lines files into the landed-table shape.

    ``source_file`` is the file path, ``landed_at`` its modification time and
    ``line_no`` the 1-based line position in the file. Large files are split
    across tasks as usual: each split's first line number comes from a small
    per-split count table, so numbering never gathers a file in one task.
    Only a line feed ends a line; a carriage return is part of it. A missing
    path gives an empty frame.
    """
    if not any_path(spark, path):
        return spark.createDataFrame([], LANDED_SCHEMA)
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    rows = text.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    blocks = rows.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first_id")
    )
    per_file = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    numbered = rows.join(offsets, ["source_file", "_block"])
    return numbered.select(
        "line_id",
        "source_file",
        (F.col("_before") + F.col("line_id") - F.col("_first_id") + 1).cast("bigint").alias("line_no"),
        "line",
        "landed_at",
    )


def scan_lines(landed: DataFrame, read_plain: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Clean, classify and parse every landed line.

    Adds ``status`` ('object', 'malformed' or 'blank'), ``keys`` (top-level
    keys as written, each once, in order of first appearance; empty unless
    the line is an object) and ``entries`` (see
    :func:`curatio.functions.json_text.object_entries`). A null line counts
    as blank. Objects inside a line may repeat a key, which Spark refuses
    unless the session allows it, so this is set here.

    ``read_plain`` may add a ``plain`` record to the lines whose text (``_clean``)
    it can read faster. They are objects and get no ``entries``, and their keys are
    parsed only where ``keys`` is used.
    """
    landed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    cleaned = landed.withColumn("_clean", F.coalesce(clean_line(F.col("line")), F.lit("")))
    parse, status = parse_object(F.col("_clean")), line_status(F.col("_clean"), F.col("_parsed"))
    if read_plain:
        cleaned = read_plain(cleaned)
        parse = F.when(F.col("plain").isNull(), parse)
        status = F.when(F.col("plain").isNotNull(), F.lit(STATUS_OBJECT)).otherwise(status)
    classified = cleaned.withColumn("_parsed", parse).withColumn("_status", status)
    is_object = F.col("_status") == F.lit(STATUS_OBJECT)
    keys = lambda parsed: F.when(is_object, raw_keys(parsed)).otherwise(F.array().cast("array<string>")).alias("keys")
    outputs = [F.col("_status").alias("status"), F.when(is_object, object_entries(F.col("_parsed"))).alias("entries")]
    # One-row inline: a Generate that the optimizer cannot push filters
    # through, so later filters on status read the computed column instead
    # of re-parsing the line inside the filter.
    if read_plain:
        all_parsed = F.coalesce("_parsed", parse_object(F.col("_clean")))
        return classified.select(*landed.columns, keys(all_parsed), F.inline(F.array(F.struct(*outputs, "plain"))))
    return classified.select(*landed.columns, F.inline(F.array(F.struct(outputs[0], keys(F.col("_parsed")), outputs[1]))))
