"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Turns stand in columns by their position, a few to a block. One ROLLUP over these
columns counts all prefixes of a block together; the block goes by the node where
the one before it ended, so long conversations just have more blocks. A node belongs
to the least conversation that runs through it. What a conversation owns is a stretch
of its own path, so a second ROLLUP over sums of owned nodes gives those of subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curatio.llm.storage import stored

BLOCK_TURNS = 4
TURNS = [f"turn_{i}" for i in range(1, BLOCK_TURNS + 1)]
NODE = ["high", "low"]
LOOKUPS = 64


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at ``depth`` 0.

    ``turns`` has ``conv_id, turn, role, text``. ``conversations`` lists the
    ``conv_id`` of all conversations, which is needed only if some have no turns.
    Turns are taken by ``turn``, null first; ties are put in a fixed order. Two turns
    are equal if role and text are, and null counts as empty. Rows without
    ``conv_id`` and other columns are left out. Without conversations there is no row.

    A node's members are the conversations that begin with its turns. Returned are
    the least member ``conv_id``, ``depth``, the parent's ``parent_conv_id``, the
    numbers of members ``n_convs``, of children ``n_children`` and of childless nodes
    in the subtree ``n_leaves``; ``saved_bytes``, how many bytes of text the subtree
    needs less if it holds each node's text once instead of once for each member; and
    ``ends_sha256``, the digest of the members that end here: their ids in ascending
    order, joined by commas.

    The turns of one conversation pass one task in order, as digests and in a stream.
    """
    blocks = stored(_blocks(turns, conversations))
    nodes = stored(_rollup(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"))
    children = nodes.where("depth > 0").groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low")).agg(F.count("*").alias("n_children"))
    chain = Window.partitionBy("conv_id").orderBy("depth")
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    nodes = stored(
        nodes.join(children, NODE, "left")
        .fillna(0, ["n_children"])
        .withColumn("saved", saved)
        .withColumn("saved_above", F.coalesce(F.sum("saved").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("branches", F.row_number().over(chain) == 1)
    )
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = _rollup(blocks.join(owned, "conv_id"), "sum(saved) AS saved_by_members, sum(leaves) AS n_leaves")
    return (
        nodes.join(sums.select(*NODE, "saved_by_members", "n_leaves"), NODE)
        .join(_parents(nodes), NODE, "left")
        .join(_ends(blocks), NODE, "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("saved_by_members") - F.col("saved_above")).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _step(side: int, depth: Column, turn: Column) -> Column:
    """What a turn at some depth adds to one half of a node's number; nothing, if there is no turn."""
    return F.when(turn.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(side), depth.cast("long"), turn))


def _numbers() -> dict[str, Column]:
    """The number of the node that the turns of a block lead to, in two halves."""
    steps = {half: [_step(side, F.col("depth") + i, F.col(turn)) for i, turn in enumerate(TURNS, 1)] for side, half in enumerate(NODE)}
    return {half: reduce(Column.bitwiseXOR, steps[half], F.col(half)) for half in NODE}


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation in blocks of turns, with the node where a block starts; one without turns has an empty block."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digests = [F.xxhash64(F.lit(side), role, text).alias(half) for side, half in enumerate(NODE)]
    each = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").alias("place"), F.struct(*digests, F.octet_length(text).alias("bytes")).alias("turn_1")
    )
    if conversations is not None:
        each = conversations.where("conv_id is not null").select("conv_id").distinct().join(each, "conv_id", "left")
    order = Window.partitionBy("conv_id").orderBy("place", "turn_1")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = each.withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    steps = {half: _step(side, F.col("depth") + 1, F.col("turn_1")) for side, half in enumerate(NODE)}
    return (
        placed.withColumns(steps)
        .withColumns(
            {half: F.coalesce(F.bit_xor(half).over(before), F.lit(0).cast("long")) for half in NODE}
            | {name: F.lead("turn_1", i).over(order) for i, name in enumerate(TURNS) if i}
            | {"ends": F.lead("turn_1", BLOCK_TURNS).over(order).isNull()}
        )
        .where(F.col("depth") % BLOCK_TURNS == 0)
        .select("conv_id", "depth", *NODE, *TURNS, "ends")
    )


def _rollup(blocks: DataFrame, totals: str) -> DataFrame:
    """``totals`` for each node, with its number, that of its parent, its depth and the bytes of its last text."""
    columns = ", ".join(TURNS)
    counted = blocks.sparkSession.sql(
        f"""SELECT depth, high, low, {columns}, {BLOCK_TURNS} - bit_count(grouping_id()) AS level, {totals}
            FROM {{blocks}} GROUP BY depth, high, low, ROLLUP ({columns})""",
        blocks=blocks,
    )
    # A block's start is the end of the one before, but for the root; groups beyond a conversation's end aren't nodes.
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    real = counted.withColumn("last", last).where("if(level = 0, depth = 0, last is not null)")
    return (
        real.withColumns(_numbers())
        .withColumn("depth", F.col("depth") + F.col("level"))
        .withColumns({f"up_{half}": F.col(half).bitwiseXOR(_step(side, F.col("depth"), F.col("last"))) for side, half in enumerate(NODE)})
        .withColumn("bytes", F.coalesce(F.col("last.bytes"), F.lit(0)).cast("long"))
        .drop(*TURNS, "level", "last")
    )


def _parents(nodes: DataFrame) -> DataFrame:
    """The owner of the parent, for nodes that belong to another conversation than their parent.

    A node can have very many such children. They ask for its owner in groups, and each group is told once.
    """
    group = F.pmod(F.xxhash64("high"), F.lit(LOOKUPS)).alias("group")
    branches = nodes.where("branches and depth > 0").select(*NODE, "up_high", "up_low", group)
    owners = nodes.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("parent_conv_id"))
    told = branches.select("up_high", "up_low", "group").distinct().join(owners, ["up_high", "up_low"])
    return branches.join(told, ["up_high", "up_low", "group"]).select(*NODE, "parent_conv_id")


def _ends(blocks: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each node.

    Ranges of ids are joined to text in parallel; only the hash of a node's text is computed in one piece.
    """
    order = [*NODE, "conv_id"]
    ends = blocks.where("ends").withColumns(_numbers()).select(*NODE, F.col("conv_id").cast("long"))
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_join_ids, "high long, low long, conv_id long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(_hash_ids, "high long, low long, ends_sha256 string")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each node in a batch as one text, after the least of them."""
    for batch in batches:
        if batch.num_rows:
            high, low, ids = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])]
            columns = [pa.array(high[starts]), pa.array(low[starts]), pa.array(ids[starts]), pa.array(texts)]
            yield pa.record_batch(columns, names=["high", "low", "conv_id", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its sorted texts."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for high, low, text in zip(*(batch[c].to_pylist() for c in ("high", "low", "ids")), strict=True):
            if (high, low) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256()
            digest.update(text.encode())
        if done:
            yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    high, low, digests = zip(*rows, strict=True)
    return pa.record_batch([pa.array(high), pa.array(low), pa.array(digests)], names=["high", "low", "ends_sha256"])
