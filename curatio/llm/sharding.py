"""A global shuffle of a corpus into equal shards, in two passes.

The first pass scatters the records over buckets of a size that one task can
hold. The second shuffles each bucket by itself and deals its records out to
the shards. Only the buckets' record counts are shared between tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from curatio.llm.storage import stored

#: So many copies of a row are made where they were counted; further ones are dealt out in blocks of this size.
BLOCK = 1000
#: Up to so many digests of repeated rows are broadcast, to tell the rows that need counting from the others.
BROADCAST_ROWS = 1_000_000


def shuffle_into_shards(
    docs: DataFrame, shards: int = 8, seed: int = 1, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Every row of ``docs`` with the ``shard`` and ``slot`` a uniform shuffle gives it.

    Shards are numbered from 0 and their row counts differ by one at most;
    slots run from 0 without gaps in each shard. Needs the columns ``doc_id``
    and ``text``, which may be null. The order depends on the seed and the rows
    alone, not on how they are partitioned. Repeated rows each keep a place of
    their own; columns named ``shard`` or ``slot`` are replaced; an empty table
    gives an empty one. ``docs`` is read several times and must give the same rows each time.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    keyed = _numbered(docs).select(
        "row",
        F.xxhash64(F.lit(seed), "digest", "number").alias("key"),
        F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(buckets)).alias("bucket"),
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )  # one row for each bucket_bytes of input
    schema = T.StructType(
        [
            T.StructField("row", docs.schema),
            T.StructField("shard", T.IntegerType()),
            T.StructField("slot", T.LongType()),
        ]
    )
    return (
        keyed.join(F.broadcast(starts), "bucket")
        .groupBy("bucket")
        .applyInArrow(_bucket_shuffler(shards, seed), schema)
        .select("row.*", "shard", "slot")
    )


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, its ``digest``, and a ``number`` that equal rows don't share.

    Equal rows are counted, partly before they are sent anywhere, and made again
    from their count. Past the first ``BLOCK`` of them, blocks of copies are dealt
    to all tasks, so no task handles all copies of a frequent row. Rows that
    occur once stay where they are, unless too many others do not.
    """
    hashable = [x.name for x in docs.schema if not any(t in x.dataType.simpleString() for t in ("map<", "variant"))]
    digest = F.xxhash64(*hashable).alias("digest")
    rows = docs.select(F.struct("*").alias("row"), digest)
    repeated = stored(docs.groupBy(digest).count().where("count > 1").select("digest"))
    few = repeated.count() <= BROADCAST_ROWS
    several = rows.join(F.broadcast(repeated), "digest", "left_semi") if few else rows
    counted = several.groupBy("row", "digest").agg(F.count("*").alias("copies"))
    first = counted.withColumn("number", F.explode(F.expr(f"sequence(0L, least(copies, {BLOCK}) - 1)")))
    more = (
        counted.where(F.col("copies") > BLOCK)
        .withColumn("block", F.explode(F.expr(f"sequence(1L, (copies - 1) div {BLOCK})")))
        .repartition("digest", "block")
        .withColumn("number", F.explode(F.expr(f"sequence(block * {BLOCK}, least(copies, (block + 1) * {BLOCK}) - 1)")))
    )
    numbered = first.select("row", "digest", "number").unionAll(more.select("row", "digest", "number"))
    if few:
        once = rows.join(F.broadcast(repeated), "digest", "left_anti")
        numbered = numbered.unionAll(once.select("row", "digest", F.lit(0).cast("long").alias("number")))
    return numbered


def _bucket_shuffler(shards: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    def shuffle(bucket: pa.Table) -> pa.Table:
        number, first = bucket["bucket"][0].as_py(), bucket["first"][0].as_py()
        order = np.argsort(bucket["key"].to_numpy(), kind="stable")  # rows arrive in any order
        np.random.default_rng([seed, number]).shuffle(order)  # Fisher-Yates
        place = first + np.arange(len(order))
        return pa.table(
            {
                "row": bucket["row"].take(pa.array(order)),
                "shard": pa.array(place % shards, pa.int32()),
                "slot": pa.array(place // shards, pa.int64()),
            }
        )

    return shuffle


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=<n>`` for each shard, its files sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
