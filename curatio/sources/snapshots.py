"""Versioned table snapshots and the quarantine CSV sink.

Layout: ``<root>/<table>/snapshot=<id>/`` where ``<id>`` is a sortable UTC
time stamp without colons (``20270101T000000123456Z``). A snapshot is
complete once its marker file ``_PUBLISHED`` exists; the marker is written
only after Spark has committed every data file, so readers never see half a
snapshot. Snapshots are never overwritten: writing to an existing id fails.
Tables are matched by exact directory name, so ``presales`` never stands in
for ``sales``.

File-system calls go through Hadoop's FileSystem API on the driver: they
touch directory listings and marker files only, never table rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.sources.checkpoints import shuffles_removed

MARKER = "_PUBLISHED"
PREFIX = "snapshot="
#: CSV with a header, quotes doubled and white space kept.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class SnapshotNotFound(FileNotFoundError):
    pass


def new_snapshot_id(now: dt.datetime | None = None) -> str:
    """Sortable UTC id of the current instant, microseconds included."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``, which may hold wildcards."""
    fs, jpath = _fs(spark, pattern)
    return bool(fs.globStatus(jpath))


def write_marker(spark: SparkSession, folder: str, text: str = "") -> None:
    fs, jpath = _fs(spark, f"{folder.rstrip('/')}/{MARKER}")
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def snapshot_path(root: str, table: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/{PREFIX}{snapshot_id}"


def write_snapshot(
    df: DataFrame, root: str, table: str, snapshot_id: str | None = None, fmt: str = "parquet"
) -> str:
    """Write ``df`` as a new snapshot of ``table``; returns its folder.

    Fails if the snapshot folder already exists. The completion marker is
    written last.
    """
    spark = df.sparkSession
    sid = snapshot_id or new_snapshot_id()
    path = snapshot_path(root, table, sid)
    if path_exists(spark, path):
        raise FileExistsError(f"snapshot already exists: {path}")
    with shuffles_removed(spark):
        df.write.mode("errorifexists").format(fmt).save(path)
    write_marker(spark, path, sid)
    return path


def list_snapshots(spark: SparkSession, root: str, table: str) -> list[tuple[str, str, bool]]:
    """(id, folder, complete) of every snapshot of ``table``, oldest first."""
    base = f"{root.rstrip('/')}/{table}"
    fs, jbase = _fs(spark, base)
    if not fs.exists(jbase):
        return []
    found = []
    for status in fs.listStatus(jbase):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            folder = str(status.getPath().toString())
            complete = bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder + "/" + MARKER)))
            found.append((name[len(PREFIX) :], folder, complete))
    return sorted(found)


def latest_snapshot(spark: SparkSession, root: str, table: str) -> str:
    """Folder of the newest complete snapshot of ``table``."""
    complete = [s for s in list_snapshots(spark, root, table) if s[2]]
    if not complete:
        raise SnapshotNotFound(f"no complete snapshot of table {table!r} under {root}")
    return complete[-1][1]


def read_latest_snapshot(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete snapshot of ``table``, ignoring unfinished writes."""
    return spark.read.format(fmt).load(latest_snapshot(spark, root, table))


def write_quarantine_csv(rejected: DataFrame, folder: str) -> str:
    """Write rejected lines as CSV with a header; reasons joined by ';'.

    Writes the (possibly empty) set of rejected lines to a new folder; an
    existing folder is never overwritten. Quotes inside values are doubled
    (standard CSV) and white space is kept, so read it back with
    ``escape='"'``, ``multiLine`` and both ``ignore...WhiteSpace`` options off.
    """
    out = rejected.withColumn("reasons", F.array_join("reasons", ";"))
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)
    return folder


def read_quarantine_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of :func:`write_quarantine_csv`, unchanged; reasons stay joined by ';'."""
    # Without a null value of its own, Spark reads an empty text in quotes as null.
    options = CSV_OPTIONS | {"multiLine": True, "lineSep": "\n", "nullValue": "\0"}
    schema = "feed string, line_id bigint, source_file string, line_no bigint, line string, reasons string"
    return spark.read.schema(schema).options(**options).csv(folder)
