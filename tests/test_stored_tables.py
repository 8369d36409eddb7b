"""Intermediate tables take little disk."""

import os
import time

from pyspark.sql import functions as F

from curatio.sources.checkpoints import materialize


def test_stored_tables_are_compressed(spark):
    table = materialize(spark.range(100_000).select(F.lit("the same address " * 10).alias("address")))
    files = [name.removeprefix("file://") for name in table.inputFiles()]
    assert files and sum(os.path.getsize(name) for name in files) < 100_000
    assert table.count() == 100_000


def _shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(blocks.size()) if (name := blocks.apply(i).getName()).startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, configured = _shuffle_files(spark), spark.conf.get(setting)
    dealt = spark.range(1000).repartition(5, "id")
    table = materialize(dealt)
    for _ in range(50):  # files are removed in the background
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.2)
    assert not left
    assert table.count() == dealt.count() == 1000
    assert spark.conf.get(setting) == configured
