"""Reading Parquet tables with enough parallelism for CPU-bound work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; spread a scan of few partitions over all cores.

    A table stored as a few large row groups scans as fewer partitions than
    the cluster has cores, which leaves parsing and partial aggregation on a
    handful of tasks. Such scans are redistributed round-robin once; inputs
    that already split into many partitions are left as they are.
    """
    df = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df
