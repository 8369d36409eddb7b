"""Long strings that occur more than once in a corpus, found by prefix-free parsing.

A rolling hash cuts texts into phrases that overlap by more than the length
sought, and whose limits depend on nearby bytes alone: each window of 200 bytes
belongs to the phrase of its least 50-byte hash. So a repeated window lies in
equal phrases or in phrases around an equal trigger, and the corpus can be sorted
by its phrases instead of its suffixes. Most of a repetitive corpus is settled by
counting phrases. The different phrases that share a trigger are cut into blocks of
windows, and single windows are compared only in blocks that are equal in part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.shingles import mixed
from curatio.llm.storage import stored

LENGTH = 200
TRIGGER = 50
STEP = 16  # windows compared at once before single ones are
SEGMENT = 1 << 21  # bytes of a text handled at once
LOW = np.uint64((1 << 22) - 1)  # bits of a trigger's hash that give way to its place
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_tables: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    if not _tables or len(_tables[0]) < size:
        room = max(size, 1 << 16)
        _tables[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(room - 1, x)]) for x in (_BASE, _INVERSE)]
    return _tables[0][:size], _tables[1][:size]


class Hashes:
    """Hashes of any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def phrases(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``trigger, phrase, first, windows``: hashes of each phrase and its trigger, and the windows that it holds."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes = Hashes(data)
    starts = np.arange(len(data) - TRIGGER + 1)
    triggers = hashes.of(starts, starts + TRIGGER)
    least = (triggers & ~LOW) | starts.astype(np.uint64)  # the leftmost of equal hashes
    width, span = LENGTH - TRIGGER + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(data) - LENGTH + 1], least[width - span :])
    at = (least & LOW).astype(np.int64)
    first = np.r_[0, np.flatnonzero(np.diff(at)) + 1]
    windows = np.diff(np.r_[first, len(at)])
    return triggers[at[first]], hashes.of(first, first + windows + LENGTH - 1), first, windows


def _segments(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """The text's bytes in parts that together hold each window once."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for start in range(0, max(1, len(data) - LENGTH + 1), SEGMENT):
        yield start, data[start : start + SEGMENT + LENGTH - 1]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["trigger", "phrase", "first", "windows"]
    for batch in batches:
        keys, parts = [], [[], [], [], []]
        for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
            for start, data in _segments(text.as_py()):
                found = phrases(data)
                keys.append(np.full(len(found[0]), key))
                for part, x in zip(parts, (found[0], found[1], found[2] + start, found[3]), strict=True):
                    part.append(x.view(np.int64))
        columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, *parts)]
        yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["key", *names])


def _blocks(batches: Iterator[pa.RecordBatch], room: int = 100_000) -> Iterator[pa.RecordBatch]:
    """The phrases asked for in blocks of up to STEP windows, each with the string that all of them hold.

    Blocks begin at fixed distances from the trigger, so equal windows of two
    phrases lie in blocks with an equal ``core``. ``left`` and ``right`` are the
    bytes around it, up to the ends of the block's first and last window.
    """
    kinds = {"key": "int64", "core": "int64", "left": "binary", "right": "binary", "first": "int64", "windows": "int32", "alone": "bool"}
    schema = pa.schema([(name, pa.type_for_alias(kind)) for name, kind in kinds.items()])
    rows: list[tuple] = []

    def together() -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    for batch in batches:
        for key, text, asks in zip(batch["key"].to_pylist(), batch["text"], batch["asks"], strict=True):
            data = text.as_py().encode("utf-8", "replace")
            for first, windows, alone in zip(*(x.to_pylist() for x in asks.values.flatten()), strict=True):
                part = data[first : first + windows + LENGTH - 1]
                rows.extend((key, core, left, right, first + at, size, alone) for core, left, right, at, size in _cut(part, windows))
                if len(rows) >= room:
                    yield together()
                    rows = []
    if rows:
        yield together()


def _cut(phrase: bytes, windows: int) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    """``core, left, right, first, windows`` of each block of a phrase."""
    hashes = Hashes(np.frombuffer(phrase, np.uint8))
    starts = np.arange(LENGTH - TRIGGER + 1)
    trigger = int(np.argmin(hashes.of(starts, starts + TRIGGER) & ~LOW))
    inner = trigger - STEP * np.arange((trigger - windows + 1) // STEP, trigger // STEP + 1)
    cores = hashes.of(inner, inner + LENGTH - STEP + 1).view(np.int64)
    for core, start in zip(cores.tolist(), inner.tolist(), strict=True):
        first, last = max(start - STEP + 1, 0), min(start, windows - 1)
        yield core, phrase[first:start], phrase[start + LENGTH - STEP + 1 : last + LENGTH], first, last - first + 1


def _span(first: str, windows: Column) -> Column:
    return F.struct(F.col(first).alias("start"), (F.col(first) + windows + LENGTH - 1).alias("end")).alias("span")


def _shared_parts(blocks: DataFrame) -> DataFrame:
    """``key, span`` of the windows of ``alone`` blocks that other blocks hold too."""
    outer = F.xxhash64("left", "right").alias("outer")
    cores = (
        blocks.select("core", outer)
        .groupBy("core")
        .agg(F.count("*").alias("n"), F.min("outer").alias("least"), F.max("outer").alias("most"))
        .where("n > 1")
        .select("core", (F.col("least") != F.col("most")).alias("varied"))
    )
    shared = stored(blocks.join(cores, "core").withColumn("outer", outer))
    settled = shared.groupBy("core", "outer").agg(F.count("*").alias("n"), F.bool_or("alone").alias("wanted")).where("n > 1 and wanted")
    whole = shared.where("alone").join(settled, ["core", "outer"]).select("key", _span("first", F.col("windows")))
    # Each window is its core with bytes on both sides, fewer on the left and more on the right from one to the next.
    edges = F.expr("xxhash64(substring(left, i + 1), substring(right, 1, length(right) - windows + 1 + i))")
    windows = (
        shared.where("varied")
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .select("core", edges.alias("edges"), "key", (F.col("first") + F.col("i")).alias("first"), "alone")
    )
    # The windows of one phrase differ, so a window found twice is in two phrases.
    twice = windows.groupBy("core", "edges").agg(F.count("*").alias("n"), F.bool_or("alone").alias("wanted")).where("n > 1 and wanted")
    parts = windows.where("alone").join(twice, ["core", "edges"]).select("key", _span("first", F.lit(1)))
    return whole.unionAll(parts)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key, spans``: the parts of texts covered by strings of 200 bytes that also start elsewhere.

    ``docs`` has a ``key`` for each text and the ``text``. Spans are (start, end) in
    bytes of the UTF-8 text; they may overlap. Texts without any are left out.
    """
    parsed = docs.mapInArrow(_parse, "key long, trigger long, phrase long, first long, windows long")
    shared = (
        parsed.groupBy("trigger")
        .agg(F.count("*").alias("n"), F.min("phrase").alias("least"), F.max("phrase").alias("most"))
        .where("n > 1")
        .select("trigger", (F.col("least") != F.col("most")).alias("varied"))
    )
    repeated = stored(parsed.join(shared, "trigger"))
    place = F.struct("key", "first", "windows")
    dictionary = stored(
        repeated.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), F.min(place).alias("place"), F.any_value("varied").alias("varied"))
    )
    whole = repeated.join(dictionary.where("n > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select(
        "key", _span("first", F.col("windows"))
    )
    asks = (
        dictionary.where("varied")
        .select("place.key", F.struct("place.first", "place.windows", (F.col("n") == 1).alias("alone")).alias("ask"))
        .groupBy("key")
        .agg(F.collect_list("ask").alias("asks"))
    )
    blocks = stored(
        docs.join(asks, "key").mapInArrow(
            _blocks, "key long, core long, left binary, right binary, first long, windows int, alone boolean"
        )
    )
    return whole.unionAll(_shared_parts(blocks)).groupBy("key").agg(F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs``: each text without its repeated parts.

    A byte is removed if a string of 200 bytes that covers it also starts anywhere
    else, in the same text or another; all such strings are removed, the first
    one too. ``spans`` are the removed runs (start, end) in bytes, in order and
    apart from each other, and ``kept`` holds the other bytes. Matches are judged
    on the input and never cross texts. Null texts count as empty; repeated rows
    of 200 bytes or more remove each other.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    spans = repeated_spans(keyed.select("key", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remover(), f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )


def _remover() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data = (text.as_py() or "").encode("utf-8", "replace")
                runs: list[dict[str, int]] = []
                if spans.is_valid:
                    starts, ends = (spans.values.field(i).to_numpy() for i in range(2))
                    order = np.argsort(starts, kind="stable")
                    starts, ends = starts[order], np.maximum.accumulate(ends[order])
                    new = np.r_[True, starts[1:] > ends[:-1]]
                    runs = [{"start": int(a), "end": int(b)} for a, b in zip(starts[new], ends[np.r_[new[1:], True]], strict=True)]
                at = [0, *(x for run in runs for x in (run["start"], run["end"])), len(data)]
                sizes.append(len(data))
                removed.append(runs)
                kept.append(b"".join(data[a:b] for a, b in zip(at[::2], at[1::2], strict=True)))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    return remove
