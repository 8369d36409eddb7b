"""Periodic runs of words: a phrase that is written over and over again.

The suffix automaton of a text has a tree of suffix links, in which the path from
a prefix to the root holds all suffixes of that prefix. Appended words are followed
in this tree: each recolours the path of its prefix with its own position, so that
every segment of the path tells where its strings ended last. A link-cut tree keeps
the segments, of which a path has few. If the last end lies at most as far back as a
segment's longest string is long, the string overlaps or touches its copy, and the
text repeats itself there with that distance as its period. Found again at each
further word, this grows into the whole run.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
LEAST_WORDS = 6
FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(docs: DataFrame, repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``doc_id, text``.

    Words are what ASCII white space separates. A run is a stretch of words with a
    smallest period, at least ``repeats`` (2 or more) periods and ``least_words``
    words long, that no neighbouring word extends. ``runs`` lists ``start, length,
    period`` of each, in words, by start and period. ``collapsed`` is the text with
    only the first period of each run, its words joined by one space. A text that is
    null or has no words has no runs and collapses to the empty string. Rows are
    judged one by one, so repeated ones do no harm; other columns are left out.
    """
    if repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, kept = [], [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                runs = word_runs(words, repeats, least_words)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                kept.append(b" ".join(without_repeats(words, runs)))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(found, RUNS), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    collapsed = texts.mapInArrow(collapse, f"doc_id {kind}, n_words bigint, runs {runs}, collapsed binary")
    return collapsed.withColumn("collapsed", F.col("collapsed").cast("string"))


def without_repeats(words: Sequence[bytes], runs: list[tuple[int, int, int]]) -> Sequence[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def word_runs(words: Sequence[bytes], repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, sorted."""
    found = []
    for start, end in _repetitive(words, repeats, least_words):
        link, length, prefixes = suffix_automaton(words[start:end])
        for (first, period), last in _grown_runs(link, length, prefixes, repeats).items():
            if last - first >= least_words:
                found.append((start + first, last - first, period))
    return sorted(found)


def _repetitive(words: Sequence[bytes], repeats: int, least_words: int) -> list[tuple[int, int]]:
    """Stretches outside which there can be no run, because some phrase of a few words occurs only once.

    In a run, every phrase of ``size`` words occurs again one period before or after. Phrases are
    told apart by hashes; equal hashes of different phrases only make a stretch longer.
    """
    size = max(1, min(max(least_words, repeats * p) - 2 * p + 1 for p in range(1, least_words + 1)))
    if len(words) <= size:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    phrases = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        phrases = phrases * FACTOR + hashes[i : len(words) - size + 1 + i]
    ordered = np.sort(phrases)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    again = np.zeros(len(phrases) + 2, np.int8)
    again[1:-1] = twice[np.minimum(np.searchsorted(twice, phrases), len(twice) - 1)] == phrases
    edges = np.flatnonzero(np.diff(again))
    stretches = zip(edges[::2].tolist(), (edges[1::2] + size - 1).tolist(), strict=True)
    return [(a, b) for a, b in stretches if b - a >= least_words]


def suffix_automaton(words: Sequence[bytes]) -> tuple[array, array, array]:
    """Suffix link and greatest length of each state, and the state of each prefix.

    State 1 is the empty string; 0 stands for none.
    """
    link, length, prefixes = array("i", [0, 0]), array("i", [0, 0]), array("i")
    steps: list[dict[bytes, int]] = [{}, {}]
    last = 1
    for word in words:
        state = len(link)
        length.append(length[last] + 1)
        link.append(1)
        steps.append({})
        at = last
        while at and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at:
            target = steps[at][word]
            if length[target] != length[at] + 1:
                whole, target = target, len(link)
                length.append(length[at] + 1)
                link.append(link[whole])
                steps.append(steps[whole].copy())
                while at and steps[at].get(word) == whole:
                    steps[at][word] = target
                    at = link[at]
                link[whole] = target
            link[state] = target
        prefixes.append(state)
        last = state
    return link, length, prefixes


def _grown_runs(link: array, length: array, prefixes: array, repeats: int) -> dict[tuple[int, int], int]:
    """The end of each run, by its start and period.

    Each path segment is a splay tree ordered by depth. ``up`` leads to a node's
    parent in it, or from its top to the state above the segment. ``last`` holds at
    the top where the strings of the segment ended last.
    """
    empty = bytes(4 * len(link))
    left, right, last, up = array("i", empty), array("i", empty), array("i", empty), array("i", link)

    def rotate(node: int) -> None:
        parent = up[node]
        above = up[parent]
        if left[parent] == node:
            inner = left[parent] = right[node]
            right[node] = parent
        else:
            inner = right[parent] = left[node]
            left[node] = parent
        if inner:
            up[inner] = parent
        up[parent], up[node] = node, above
        if left[above] == parent:
            left[above] = node
        elif right[above] == parent:
            right[above] = node
        else:
            last[node] = last[parent]

    runs: dict[tuple[int, int], int] = {}
    for end, node in enumerate(prefixes, 1):
        below = 0
        while node:
            while left[up[node]] == node or right[up[node]] == node:
                parent = up[node]
                above = up[parent]
                if left[above] == parent or right[above] == parent:
                    rotate(parent if (left[above] == parent) == (left[parent] == node) else node)
                rotate(node)
            period = end - last[node]
            if last[node] and (repeats - 1) * period <= length[node]:
                runs[end - period - length[node], period] = end
            if right[node]:
                last[right[node]] = last[node]
            right[node] = below
            below, node = node, up[node]
        last[below] = end
    return runs
