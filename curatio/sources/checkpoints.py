"""The shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from the context or ``spark.checkpoint.dir``.

    On a local master with none configured, a private temporary folder is
    set (a local run has no other machines to share it with); on a cluster a
    missing setting is an error, because checkpoints must be on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="curatio-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running publishing jobs")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query that is run within as soon as it ends.

    Otherwise they stay until Python and the JVM have forgotten the query, and the
    disk fills with those of all steps of a job. For queries that are run once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet, read it back and so cut its lineage.

    Suites, reports and profiles read their input many times; reading a stored
    table avoids re-planning and re-running an expensive plan for each. Parquet
    is compressed, and each reader takes only the columns it needs.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
