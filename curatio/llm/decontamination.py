"""Passages of benchmark items in a corpus, by a prefix-filtered set join.

An item is cut into windows of ten words. A text can contain a window only if it
contains the window's rarest word, so the join is on that word alone: it is the
necessary prefix of a containment join. The few places found are then checked
for room around the word and for the exact window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.storage import stored

WINDOW = 10
BLOCK = 100_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The runs of digits, letters and non-ASCII characters in ``text``, as they are written."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda word: word != "")


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``item_id, window, words, size``: each run of ``length`` words, or all words of a shorter item."""
    split = benchmark.select("item_id", words_of(F.translate("text", UPPER, LOWER)).alias("words")).where("size(words) > 0")
    return split.select(
        "item_id",
        F.explode(
            F.expr(f"transform(sequence(1, greatest(size(words) - {length - 1}, 1)), i -> slice(words, i, {length}))")
        ).alias("words"),
    ).select("item_id", "words", F.array_join("words", " ").alias("window"), F.size("words").alias("size"))


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``doc_id, text_hash, start, size, item_id``: where benchmark windows occur in texts.

    ``start`` counts words from 0. Equal rows of ``docs`` give the same rows here,
    once for each. Item texts that are null or have no word give no window.
    """
    windows = stored(benchmark_windows(benchmark, length).groupBy("window", "words", "size").agg(F.collect_set("item_id").alias("items")))
    words = stored(windows.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).distinct())
    n_windows = windows.count()
    blocks = range(max(1, -(-n_windows // BLOCK)))
    text_words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("text_words"))
    # Blocks of windows bound the size of each broadcast whatever the benchmark's size.
    block = lambda df, key, i: F.broadcast(df.where(F.pmod(F.xxhash64(key), F.lit(len(blocks))) == i))
    said = text_words.select(F.explode("text_words").alias("said")).select(F.lower("said").alias("word"))
    counts = stored(
        reduce(DataFrame.unionAll, [said.join(block(words, "word", i), "word") for i in blocks]).groupBy("word").count()
    )
    rarest = (
        windows.select("*", F.posexplode("words").alias("at", "said"))
        .withColumn("word", F.lower("said"))
        .join(counts, "word")  # a window with a word that no text has is nowhere
        .groupBy("window", "size", "items")
        .agg(F.min(F.struct("count", "word", "at")).alias("rare"), F.count("*").alias("found"))
        .where("found = size")
        .select("window", "size", "items", "rare.word", "rare.at")
    )
    rarest = stored(rarest)
    places = text_words.select("*", F.posexplode("text_words").alias("place", "said")).withColumn("word", F.lower("said"))
    start = F.col("place") - F.col("at")
    passage = F.array_join(F.slice("text_words", F.greatest(start, F.lit(0)) + 1, F.col("size")), " ")
    found = [
        places.join(block(rarest, "window", i), "word")
        .where((start >= 0) & (start + F.col("size") <= F.size("text_words")))
        .where(F.translate(passage, UPPER, LOWER) == F.col("window"))
        .select("doc_id", "text_hash", start.alias("start"), "size", F.explode("items").alias("item_id"))
        for i in blocks
    ]
    return reduce(DataFrame.unionAll, found)


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """How much of each text is benchmark passages.

    Returns for every row of ``docs``: ``doc_id, text_hash, n_words, n_hit`` (words
    inside any window found), ``items`` (their ids as sorted strings) and
    ``contaminated`` (any hit). Null texts have no words; repeated rows each get
    the same result. Columns other than ``doc_id`` and ``text`` aren't used.
    """
    found = stored(find_passages(docs, benchmark, length))
    key = ["doc_id", "text_hash"]
    hits = (
        found.select(*key, F.explode(F.expr("sequence(start, start + size - 1)")).alias("place"))
        .distinct()
        .groupBy(*key)
        .agg(F.count("*").alias("n_hit"))
    )
    items = found.select(*key, "item_id").distinct().groupBy(*key).agg(F.array_sort(F.collect_list(F.col("item_id").cast("string"))).alias("items"))
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    hit = hits.join(items, same(hits, items)).select(hits["doc_id"], hits["text_hash"], "n_hit", "items")
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return every.join(hit, same(every, hit), "left").select(
        every["doc_id"],
        every["text_hash"],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of a benchmark item."""
    found = stored(find_passages(docs, benchmark, length).select("doc_id", "text_hash").distinct())
    return docs.join(
        found,
        docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"]),
        "left_anti",
    )
