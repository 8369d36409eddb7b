"""Near-duplicate embeddings by cross-polytope hashing.

A fast pseudo-random rotation (sign flips and Hadamard transforms) turns each
vector; its hash is the axis nearest to it, so that vectors of a small angle often
get one hash. Each table joins three such hashes, and a vector goes to several
buckets of a table: that of its nearest axes, and those with one of them replaced
by the second nearest. Only bucket numbers are dealt at first. Vectors follow into
buckets that several share, where all pairs are compared by cosine, in blocks of a
bounded number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.blocks import runs
from curatio.llm.components import connected_components
from curatio.llm.shingles import mixed
from curatio.llm.storage import stored

LEAST_COSINE = 0.93
PARTS = 3
BLOCK = 1024


def tables(size: int) -> int:
    """How many hash tables let two vectors of ``size`` numbers at a cosine of 0.93 meet with a probability of 0.96.

    The more axes there are, the less often two vectors have the same nearest one:
    each doubling of the width takes one table more.
    """
    return max(4, (size - 1).bit_length() - 2)


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random sign flips and a fast Hadamard transform; pads to a power of two."""
    rows, size = vectors.shape
    width = max(2, 1 << (size - 1).bit_length())
    turned = np.zeros((rows, width))
    turned[:, :size] = vectors
    random = np.random.default_rng(seed)
    for _ in range(3):
        turned = turned * random.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = turned.reshape(rows, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
            half *= 2
        turned /= np.sqrt(width)
    return turned


def buckets(vectors: np.ndarray, space: int) -> np.ndarray:
    """The numbers of each vector's buckets, ``PARTS`` + 1 for each table; each ``space`` has buckets of its own."""
    found = []
    for table in range(tables(vectors.shape[1])):
        axes = []
        for part in range(PARTS):
            turned = rotate(vectors, PARTS * table + part)
            nearest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            axes.append(2 * nearest + (np.take_along_axis(turned, nearest, axis=1) < 0))
        for second in range(PARTS + 1):  # the last one has the nearest axis in every part
            number = np.full(len(vectors), table)
            for part in range(PARTS):
                number = number * 2 * turned.shape[1] + axes[part][:, int(part == second)]
            found.append(number)
    return mixed(mixed(np.stack(found, axis=1).view(np.uint64)) ^ np.int64(space).view(np.uint64)).view(np.int64)


def link_embeddings(embeddings: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors of one label are linked if their cosine is 0.93 or more in double
    precision. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the least ``vec_id`` reachable by links, and ``kept`` marks
    the vector of that id. A vector without id or label, or that is null, zero, or
    has null or non-finite components, has no links. ``vec_id`` should be unique;
    a repeated row counts as one more vector.
    """
    sound = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    usable = embeddings.where(sound).select("vec_id", "label", "embedding")
    # Equal vectors of a label are one node, however many there are; 128 bits tell them apart.
    digest = [F.xxhash64(F.lit(i), "label", "embedding").alias(name) for i, name in enumerate(("high", "low"))]
    rows = stored(usable.select("vec_id", *digest))
    nodes = stored(rows.groupBy("high", "low").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    vectors = usable.select(F.col("vec_id").alias("node"), F.xxhash64("label", F.size("embedding")).alias("space"), "embedding")
    dealt = stored(vectors.mapInArrow(_deal, "node long, buckets array<long>").join(nodes.select("node", "copies"), "node"))
    each = dealt.select("node", "copies", F.explode("buckets").alias("bucket"))
    sizes = each.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = (
        each.join(sizes, "bucket")
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK))
        .withColumn("mine", F.pmod(F.xxhash64("node", "bucket"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("block", F.least("mine", "other") * F.col("blocks") + F.greatest("mine", "other"))
        .select("bucket", "block", "mine", "node", "copies")
    )
    found = stored(
        stored(met)
        .join(vectors, "node")
        .repartition("space", "bucket", "block")
        .sortWithinPartitions("space", "bucket", "block")
        .mapInArrow(_compare, "node long, links long, least long")
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    results = (
        nodes.join(totals, "node", "left")
        .join(groups, "node", "left")
        .select(
            "high",
            "low",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = rows.join(results, ["high", "low"]).select("vec_id", "n_links", "component_id")
    alone = embeddings.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spaces = batch["space"].to_numpy()
        for space in np.unique(spaces):  # vectors of one label and length
            rows = batch.take(pa.array(np.flatnonzero(spaces == space)))
            numbers = buckets(_vectors(rows["embedding"]), space)
            limits = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]
            dealt = pa.ListArray.from_arrays(pa.array(limits), pa.array(numbers.ravel()))
            yield pa.record_batch([rows["node"], dealt], names=["node", "buckets"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a block: how many vectors it is newly linked with, and the least node of its group there.

    Two vectors can meet in several buckets; the link counts in the first of them.
    """
    for rows in runs(batches, ["space", "bucket", "block"]):
        rows = rows.take(pa.array(np.unique(rows["node"].to_numpy(), return_index=True)[1]))  # repeated rows meet once
        if rows.num_rows < 2:
            continue
        vectors = _vectors(rows["embedding"])
        node, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "mine"))
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = unit @ unit.T >= LEAST_COSINE
        np.fill_diagonal(linked, False)
        if block.min() != block.max():  # pairs within one block meet in a task of their own
            linked &= block[:, None] != block[None, :]
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            continue
        linked, node, copies = linked[np.ix_(some, some)], node[some], copies[some]
        numbers = buckets(vectors[some], rows["space"][0].as_py())
        here = rows["bucket"][0].as_py()
        earlier = np.zeros_like(linked)
        for column in numbers.T:
            before = column < here
            if before.any():
                earlier |= before[:, None] & (numbers[None, :, :] == column[:, None, None]).any(axis=2)
        least = node.copy()
        while True:
            lower = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == least).all():
                break
            least = lower
        yield pa.record_batch(
            [pa.array(node), pa.array(((linked & ~earlier) * copies[None, :]).sum(axis=1)), pa.array(least)],
            names=["node", "links", "least"],
        )
