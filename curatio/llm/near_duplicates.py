"""Near-duplicate texts by consistent weighted sampling over TF-IDF word shingles.

A text is a set of five-word shingles, each weighted by its count and by how few
documents have it. Improved consistent weighted sampling draws samples that two
texts share with a probability equal to their weighted Jaccard similarity. Texts
that agree in a whole band of samples meet in a bucket; the samples tell which
pairs are worth a look, and those are verified on the whole texts.

A bucket is never expanded into all pairs. First, blocks of a bounded number of
its texts are joined into trees, which settles groups of copies of any size with
one link for each text. Then texts that are still in different groups are compared,
again in bounded blocks. Their pairs are verified inside the block, which hands on
only links that join two groups: fewer than it has texts, however many are similar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.blocks import runs
from curatio.llm.components import connected_components
from curatio.llm.shingles import mixed, shingles
from curatio.llm.storage import stored

SIMILARITY = 0.8
BANDS, ROWS = 9, 3
#: Of 27 samples, texts of similarity 0.8 share 14 or fewer once in 500 times or so.
LEAST_SHARED = 15
BLOCK = 256
#: Shingles in a larger share of all documents weigh less; their number is at most 1 / COMMON times the mean length of a text.
COMMON = 0.01

_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of shingles that over ``COMMON`` of all documents have, and their exact shares.

    A shingle that common overall is as common in some chunk of the corpus. So each
    chunk proposes those that reach half the share in it, proposals that can't
    reach the whole share are dropped, and the rest are counted everywhere.
    """
    texts = docs.select("text")
    proposed = texts.mapInArrow(_propose, "shingle long, found long, seen long")
    rows = texts.count()
    possible = (
        proposed.groupBy("shingle")
        .agg(F.sum("found").alias("found"), F.sum("seen").alias("seen"))
        .where(F.col("found") + (F.lit(rows) - F.col("seen")) * COMMON / 2 > rows * COMMON)
    )
    candidates = np.sort(np.array([r[0] for r in possible.select("shingle").toLocalIterator()], np.int64).view(np.uint64))
    if not len(candidates):
        return candidates, np.zeros(0)
    counted = texts.mapInArrow(_count(candidates), "at int, found long").groupBy("at").agg(F.sum("found").alias("found"))
    shares = np.zeros(len(candidates))
    for at, found in counted.toLocalIterator():
        shares[at] = found / rows
    return candidates[shares > COMMON], shares[shares > COMMON]


def _propose(batches: Iterator[pa.RecordBatch], chunk: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    found, size, seen = [], 0, 0

    def proposals() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        kept = counts >= seen * COMMON / 2
        columns = [values[kept].view(np.int64), counts[kept], np.full(int(kept.sum()), seen)]
        return pa.record_batch([pa.array(c) for c in columns], names=["shingle", "found", "seen"])

    for batch in batches:
        for text in batch["text"]:
            found.append(shingles(text.as_py())[0])
            size, seen = size + len(found[-1]), seen + 1
            if size >= chunk:
                yield proposals()
                found, size, seen = [], 0, 0
    if found:
        yield proposals()


def _count(candidates: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[np.isin(candidates, shingles(text.as_py())[0], assume_unique=True)] += 1
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["at", "found"])

    return count


class Weights:
    """TF-IDF weights of a text's shingles.

    The IDF falls from 1.5, for shingles in ``COMMON`` of all documents or fewer, to 1
    for those in all. A wider range would hide the largest groups of copies: what
    they share is common for that very reason, and each change in a copy is rare.
    """

    def __init__(self, common: np.ndarray, shares: np.ndarray):
        self.common, self.idf = common, 1 + 0.5 * np.log(shares) / np.log(COMMON)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found, counts = shingles(text)
        idf = np.full(len(found), 1.5)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, found), len(self.common) - 1)
            idf = np.where(self.common[at] == found, self.idf[at], idf)
        return found, counts * idf


def weighted_samples(found: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Improved consistent weighted sampling: a row of 64-bit samples, one for each seed, for each text.

    The shingles of several texts, none of them empty, follow each other; text ``i`` begins at ``starts[i]``.
    """
    samples = np.empty((len(starts), len(_SEEDS)), np.uint64)
    logs = np.log(weights).astype(np.float32)
    lengths = np.diff(starts, append=len(found))
    low, half, unit = np.uint64(0xFFFFFFFF), np.uint64(32), np.float32(2.0**-32)
    for i, seed in enumerate(_SEEDS):
        x = mixed(found ^ seed)
        y = x * np.uint64(0xD6E8FEB86659FD93)
        y ^= y >> half
        # Two gamma variables from two uniform ones each, and the uniform offset of the grid.
        r = (x & low).astype(np.float32) * unit * ((x >> half).astype(np.float32) * unit)
        r = -np.log(np.clip(r, np.float32(1e-20), np.float32(0.999999)))
        c = (y & low).astype(np.float32) * unit * ((y >> half).astype(np.float32) * unit)
        c = -np.log(np.clip(c, np.float32(1e-20), np.float32(0.9999999)))
        beta = ((x * np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
        step = np.floor(logs / r + beta)
        order = np.log(c) - r * (step - beta + 1)
        least = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, starts), lengths))
        least = least[np.searchsorted(least, starts)]  # the first in each text
        samples[:, i] = found[least] ^ mixed(step[least].astype(np.int64).view(np.uint64))
    return mixed(samples ^ _SEEDS)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The sum of the lesser weights over the sum of the greater ones."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][in_a], b[1][in_b]).sum())
    total = float(a[1].sum() + b[1].sum()) - shared
    return shared / total if total else 0.0


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, class_id, kept`` for every row of ``docs``.

    Rows belong to one class if their texts are equal or linked, directly or
    through others, by a weighted Jaccard similarity of 0.8 or more. ``class_id``
    is the least ``doc_id`` of the class, and ``kept`` marks the rows of the one
    document that stands for it; exact repeats of a row are marked alike. Null and
    empty texts are equal to each other; texts without a word are similar only
    to equal ones. ``text_key`` is a digest of the text.
    """
    weights = Weights(*common_shingles(docs))
    rows = stored(docs.select("doc_id", "text").mapInArrow(_sketcher(weights), f"doc_id {_kind(docs)}, node binary, samples binary"))
    nodes = stored(rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("samples").alias("samples")))
    bands = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(samples, i * {8 * ROWS} + 1, {8 * ROWS})))")
    members = nodes.where("samples is not null").select("node", "samples", F.explode(bands).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"))
    suspects = members.select("node").distinct()
    texts = stored(
        docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("node"), "text")
        .join(suspects, "node", "left_semi")
        .groupBy("node")
        .agg(F.any_value("text").alias("text"))
    )
    trees = _links(_tree_pairs(members), texts, weights)
    groups = connected_components(trees)
    remaining = _remaining_links(members, groups, texts, weights)
    if not remaining.isEmpty():
        groups = connected_components(trees.unionAll(remaining))
    classes = nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = classes.groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("least"))
    classes = classes.join(least, "component").select(
        "node", F.col("least.doc_id").alias("class_id"), (F.col("node") == F.col("least.node")).alias("stands")
    )
    return rows.join(classes, "node").select(
        "doc_id",
        F.lower(F.hex("node")).alias("text_key"),
        "class_id",
        (F.col("stands") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicate texts, with all its columns."""
    key = lambda text_key: F.concat_ws(":", text_key, F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    kept = near_duplicate_classes(docs).where("kept").select(key(F.col("text_key")).alias("keep")).distinct()
    named = docs.select(F.struct("*").alias("row"), key(F.md5(F.coalesce("text", F.lit("")))).alias("keep"))
    return named.join(stored(kept), "keep", "left_semi").dropDuplicates(["keep"]).select("row.*")


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _sketcher(weights: Weights, room: int = 16_384) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Digests and samples of texts; sampling is done for about ``room`` shingles at once."""

    def sampled(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[bytes | None]:
        full = [part for part in parts if len(part[0])]
        if not full:
            return [None] * len(parts)
        found, weight = (np.concatenate(x) for x in zip(*full, strict=True))
        starts = np.cumsum([0, *(len(part[0]) for part in full[:-1])])
        rows = iter(weighted_samples(found, weight, starts))
        return [next(rows).tobytes() if len(part[0]) else None for part in parts]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, samples, parts, size = [], [], [], 0
            for value in batch["text"]:
                text = value.as_py() or ""
                nodes.append(hashlib.md5(text.encode("utf-8", "replace")).digest())
                parts.append(weights.of(text))
                size += len(parts[-1][0])
                if size >= room:
                    samples += sampled(parts)
                    parts, size = [], 0
            samples += sampled(parts)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(nodes, pa.binary()), pa.array(samples, pa.binary())],
                names=["doc_id", "node", "samples"],
            )

    return sketch


def _tree_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that join the similar texts within each block of each bucket into trees."""
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = members.withColumn("block", F.pmod(F.xxhash64("node", "bucket"), blocks))
    return _by_block(dealt.select("bucket", "block", "node", "samples"))


def _remaining_links(members: DataFrame, groups: DataFrame, texts: DataFrame, weights: Weights) -> DataFrame:
    """Links ``a, b`` between similar texts of one bucket that are in different groups so far.

    In each bucket the members outside its largest group ask, all answer.
    Askers and answerers are dealt into blocks, so that each pair meets once. Only
    texts whose samples are close to another group's are read there.
    """
    placed = members.join(groups.select("node", F.col("component").alias("group")), "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    largest = (
        placed.groupBy("bucket", "group")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("size"))
        .where("most.n < size")
        .select("bucket", F.col("most.group").alias("largest"), F.ceil((F.col("size") - F.col("most.n")) / BLOCK).alias("asking"), F.ceil(F.col("size") / BLOCK).alias("answering"))
    )
    placed = placed.join(largest, "bucket")
    mine = F.xxhash64("node", "bucket")
    answers = placed.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("asking") - 1)).alias("ask"), F.pmod(mine, F.col("answering")).alias("answer"), F.lit(False).alias("asks")
    )
    asks = placed.where("group != largest").select(
        "*", F.pmod(mine, F.col("asking")).alias("ask"), F.explode(F.sequence(F.lit(0), F.col("answering") - 1)).alias("answer"), F.lit(True).alias("asks")
    )
    dealt = answers.unionByName(asks).withColumn("block", F.col("ask") * F.col("answering") + F.col("answer"))
    columns = "bucket long, block long, asks boolean, node binary, samples binary, group binary"
    close = _sorted_blocks(dealt.select("bucket", "block", "asks", "node", "samples", "group")).mapInArrow(_close, columns)
    read = stored(close).join(texts, "node")
    return stored(_sorted_blocks(read).mapInArrow(_joining(weights), "a binary, b binary"))


def _sorted_blocks(dealt: DataFrame) -> DataFrame:
    return dealt.repartition("bucket", "block").sortWithinPartitions("bucket", "block")


def _compared(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, Callable[[int], np.ndarray]]:
    """The numbers of the asking texts, the groups of all, and which answers share enough samples with a text."""
    asks = rows["asks"].to_numpy()
    groups = np.unique(np.array(rows["group"].to_pylist(), object), return_inverse=True)[1]
    samples = np.frombuffer(b"".join(rows["samples"].to_pylist()), np.uint64).reshape(len(asks), -1)
    others = np.flatnonzero(~asks)

    def alike(i: int) -> np.ndarray:
        return others[((samples[others] == samples[i]).sum(axis=1) >= LEAST_SHARED) & (groups[others] != groups[i])]

    return np.flatnonzero(asks), groups, alike


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each block whose samples are close to those of a text of another group."""
    for rows in runs(batches, ["bucket", "block"]):
        asking, _, alike = _compared(rows)
        close = np.zeros(rows.num_rows, bool)
        for i in asking:
            found = alike(i)
            close[found] = True
            close[i] |= len(found) > 0
        yield from rows.filter(pa.array(close)).to_batches()


def _joining(weights: Weights) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of a similarity of 0.8 or more that join the groups of each block into larger ones."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["bucket", "block"]):
            asking, groups, alike = _compared(rows)
            similar = _similarities([weights.of(text.as_py()) for text in rows["text"]])
            links = []
            for i in asking:
                near = alike(i)
                if len(near):
                    for j in near[similar(i)[near] >= SIMILARITY]:
                        if groups[i] != groups[j]:
                            links.append((i, j))
                            groups[groups == groups[j]] = groups[i]
            if links:
                ends = [rows["node"].take(pa.array(side)).combine_chunks() for side in zip(*links, strict=True)]
                yield pa.record_batch(ends, names=["a", "b"])

    return join


def _similarities(texts: list[tuple[np.ndarray, np.ndarray]]) -> Callable[[int], np.ndarray]:
    """A function that gives the weighted Jaccard similarity of one of the texts with all; none may be empty."""
    found, weight = (np.concatenate(x) for x in zip(*texts, strict=True))
    ends = np.cumsum([len(x) for x, _ in texts])
    starts = ends - [len(x) for x, _ in texts]
    values, place = np.unique(found, return_inverse=True)
    totals, own = np.add.reduceat(weight, starts), np.zeros(len(values))

    def similar(i: int) -> np.ndarray:
        mine = slice(starts[i], ends[i])
        own[place[mine]] = weight[mine]
        shared = np.add.reduceat(np.minimum(weight, own[place]), starts)
        own[place[mine]] = 0
        return shared / (totals + totals[i] - shared)

    return similar


def _by_block(dealt: DataFrame) -> DataFrame:
    """The trees of each block; a task reads its blocks one after another."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["bucket", "block"]):
            if rows.num_rows < 2:
                continue
            nodes = rows["node"].to_pylist()
            samples = np.frombuffer(b"".join(rows["samples"].to_pylist()), np.uint64).reshape(len(nodes), -1)
            found = _trees(samples)
            if found:
                yield pa.record_batch([pa.array([nodes[i] for i, _ in found], pa.binary()), pa.array([nodes[j] for _, j in found], pa.binary())], names=["a", "b"])

    return _sorted_blocks(dealt).mapInArrow(pairs, "a binary, b binary")


def _trees(samples: np.ndarray) -> list[tuple[int, int]]:
    """Trees of most similar pairs (Prim's algorithm) over all pairs that share enough samples."""
    n = len(samples)
    outside = np.ones(n, bool)
    best, source = np.zeros(n, np.int64), np.zeros(n, np.int64)
    pairs = []
    at = 0
    for _ in range(n - 1):
        outside[at] = False
        shared = (samples == samples[at]).sum(axis=1)
        better = shared > best
        best[better], source[better] = shared[better], at
        at = int(np.argmax(np.where(outside, best, -1)))
        if best[at] >= LEAST_SHARED:
            pairs.append((at, int(source[at])))
    return pairs


def _links(pairs: DataFrame, texts: DataFrame, weights: Weights) -> DataFrame:
    """The pairs whose whole texts have a weighted Jaccard similarity of 0.8 or more."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            kept = []
            for i, (a, x, y) in enumerate(zip(batch["a"].to_pylist(), batch["x"], batch["y"], strict=True)):
                if a != last:
                    last, first = a, weights.of(x.as_py())
                kept.append(weighted_jaccard(first, weights.of(y.as_py())) >= SIMILARITY)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    once = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    sides = once.join(texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b").join(
        texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a"
    )
    return stored(sides.select("a", "b", "x", "y").mapInArrow(verified, "a binary, b binary"))
