"""Mixing the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.storage import stored

SALTS = 32
#: Further copies of a row are made elsewhere, in blocks of this size.
BLOCK = 1000


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 1, number: str | None = "copy"
) -> DataFrame:
    """Repeat or drop documents so that each source gets its share, then shuffle them all.

    ``weights`` gives the wanted share of documents by ``source``; it need not
    add up to 1, and sources that it lacks are left out. Without it all sources,
    the null source among them, get equal shares. A document of a source with
    share ``w`` of the total and ``n`` of the ``N`` documents is repeated
    ``Poisson(w * N / n)`` times, from a uniform number hashed from the seed,
    ``doc_id`` and ``text``: the result doesn't depend on partitioning, and the
    expected size is that of the input.

    The copies of a row are numbered from 1 in the column ``number``, which replaces
    one of that name; if it is None, only the columns of ``docs`` are returned.
    Equal rows get equal numbers of copies. An empty table gives an empty one.
    """
    docs = docs.drop(number) if number else docs
    totals = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        totals = totals.withColumn("weight", F.lit(1.0))
    else:
        wanted = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        totals = totals.withColumn("weight", wanted[F.col("source")]).where("weight > 0")
    totals = stored(totals)
    corpus = totals.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights")).first()
    rates = totals.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("mix_source"),
        (F.col("weight") / (corpus["weights"] or 1.0) * (corpus["rows"] or 0) / F.col("n")).alias("rate"),
    )
    # Small, it is broadcast; large, the salt splits the largest source among tasks.
    rates = stored(
        rates.mapInPandas(_distributions, "mix_source string, least long, cumulative array<double>").withColumn(
            "mix_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        )
    )
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = F.shiftrightunsigned(draw, 11) * 2.0**-53
    drawn = docs.select(
        F.struct("*").alias("row"),
        draw.alias("draw"),
        uniform.alias("uniform"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("mix_source"),
        F.pmod(draw, F.lit(SALTS)).cast("int").alias("mix_salt"),
    )
    counted = (
        drawn.join(rates, ["mix_source", "mix_salt"])
        .withColumn("copies", F.expr("least + size(filter(cumulative, c -> c <= uniform))"))
        .select("row", "draw", "copies")
    )
    copies = (
        _copies(counted)
        .withColumn("place", F.xxhash64(F.lit(seed), "draw", "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
    )
    return copies.select("row.*", F.col("copy").alias(number)) if number else copies.select("row.*")


def _copies(counted: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, numbered by ``copy``; a row with very many is made by several tasks."""
    first = counted.where("copies > 0").withColumn("copy", F.explode(F.expr(f"sequence(1L, least(copies, {BLOCK}))")))
    more = (
        counted.where(F.col("copies") > BLOCK)
        .withColumn("block", F.explode(F.expr(f"sequence(1L, (copies - 1) div {BLOCK})")))
        .repartition("draw", "block")
        .withColumn("copy", F.explode(F.expr(f"sequence(block * {BLOCK} + 1, least(copies, (block + 1) * {BLOCK}))")))
    )
    return first.select("row", "draw", "copy").unionAll(more.select("row", "draw", "copy"))


def _distributions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The Poisson distribution function of each rate, where it isn't 0 or 1 to 1e-30 or so."""
    for batch in batches:
        rows = []
        for source, rate in zip(batch["mix_source"], batch["rate"], strict=True):
            reach = 12 * math.sqrt(rate) + 30
            least = max(0, int(rate - reach))
            counts = np.arange(least, int(rate + reach) + 1)
            logs = counts * math.log(rate) - rate - np.array([math.lgamma(k + 1.0) for k in counts])
            rows.append((source, least, np.cumsum(np.exp(logs))))
        yield pd.DataFrame(rows, columns=["mix_source", "least", "cumulative"])
