"""Nearest neighbours by a permutation index.

Vectors are dealt into blocks of a bounded size, by width and rough length. Some
vectors of a block serve as its pivots. Each vector is posted in the inverted files
of its nearest pivots, with their order. A query orders the pivots too, and the
footrule distance between both orders ranks the vectors of the block. The best
share of them is compared with the query itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curatio.llm.storage import stored

PIVOTS = 256
NEAREST_PIVOTS = 64
COMPARED_SHARE = 0.3
LEAST_COMPARED = 512
BLOCK = 8192
QUERIES = 4096
FOUND = "query_id bigint, vec_id bigint, score double"


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` vectors with the greatest inner product for each query.

    ``vectors`` has ``vec_id, embedding`` and ``queries`` has ``query_id,
    embedding``; other columns are left out. Rank 1 is the nearest, and of equally
    near vectors the one with the lesser id comes first. Vectors of a query's own id
    are left out. All scores are exact, but some neighbours can be missed: 0.95 or
    more are found among random unit vectors of 64 numbers. Vectors that are null,
    zero, or have null or non-finite components neither ask nor answer, nor do rows
    without id. Vectors of different widths never meet.
    """
    asked = queries.where(_sound() & F.col("query_id").isNotNull()).select(
        "query_id", F.col("embedding").alias("query"), F.size("embedding").alias("width")
    )
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    known = vectors.where(_sound() & F.col("vec_id").isNotNull()).select(
        "vec_id",
        "embedding",
        F.size("embedding").alias("width"),
        # Within a tenth of the same length, the angle alone tells how great an inner product is.
        F.coalesce(F.round(5 * F.log(squares)), F.lit(0.0)).alias("band"),
    )
    bands = stored(known.groupBy("width", "band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    parts = max(1, -(-asked.count() // QUERIES))
    placed = (
        known.join(bands, ["width", "band"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    )
    blocks = bands.select("width", "band", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
    asking = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")).join(blocks, "width")
    key = ["width", "band", "block", "part"]
    found = (
        asking.groupBy(*key)
        .cogroup(placed.groupBy(*key))
        .applyInArrow(lambda left, right: search_block(left, right, count), FOUND)
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_block(queries: pa.Table, vectors: pa.Table, count: int) -> pa.Table:
    """The best ``count`` vectors of one block for each query."""
    ids, asking = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    found = []
    if len(ids) and len(asking):
        order = np.argsort(ids, kind="stable")  # the lesser id comes first, and a task run again finds the same
        ids, known, asked = ids[order], _matrix(vectors["embedding"])[order], _matrix(queries["query"])
        for query, closeness in enumerate(_closeness(known, asked)):
            compared = max(LEAST_COMPARED, int(COMPARED_SHARE * len(ids)))
            if compared < len(ids):
                bound = np.partition(closeness, len(ids) - compared)[len(ids) - compared]
                near = np.flatnonzero(closeness >= bound)
            else:
                near = np.arange(len(ids))
            near = near[ids[near] != asking[query]]
            scores = (known[near] * asked[query]).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:count]
            found.append((np.full(len(best), asking[query]), ids[near[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, t) for t in ("i8", "i8", "f8")]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _closeness(known: np.ndarray, asked: np.ndarray) -> Iterator[np.ndarray]:
    """For each query, how much less than its maximum the footrule distance to each vector is, halved.

    Pivots beyond the nearest ones all take the next place. A pivot then lessens the distance only if
    it is among the nearest of both, so the files of a query's own nearest pivots tell all.
    """
    pivots = known[np.random.default_rng(0).permutation(len(known))[:PIVOTS]]
    pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    posted, asking = _places(known, pivots), _places(asked, pivots)
    farthest = min(NEAREST_PIVOTS, len(pivots))
    # The inverted file of each pivot: how near it is to each vector, 0 where it isn't among the nearest.
    files = np.ascontiguousarray(np.maximum(farthest - posted.T, 0))
    for places in asking:
        own = np.flatnonzero(places < farthest)
        yield np.minimum(files[own], farthest - places[own, None]).sum(axis=0, dtype=np.int16)


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of each pivot in each vector's order of pivots, nearest first."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return places


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _sound() -> Column:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists("embedding", lambda x: x != 0)
