"""Token ids of a corpus in ORC files that can be read in parallel and by document.

The files hold one row for each document in ascending ``doc_id`` order. ORC
run-length encodes the ids, keeps the least and greatest ``doc_id`` of each
stripe and row group, and a Bloom filter on ``doc_id``, so that a lookup of a few
documents skips nearly all data while a full read splits by stripes.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS_KEPT = 500_000
# Byte-level tokenizers write each byte as a printable character: its own, or the next one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_words: dict[str, dict[str, bytes]] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode each text with the tokenizer file and write the ids, ``end_id`` last, to ``path``.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file, not a path, so
    that executors need no file of the driver's. Columns: ``doc_id``, ``ids``,
    and the place of the document: ``part``, a range of documents in ``doc_id``
    order, and ``offset``, the ids before it in that part. Null and empty texts
    have the end id alone; documents of one ``doc_id`` follow each other in the
    order of their text's hash, those without one come first.
    """
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(
        _encoder(tokenizer, end_id), f"doc_id {kind}, part int, offset long, ids array<int>"
    ).write.option("orc.bloom.filter.columns", "doc_id").option("orc.compress", "zstd").option(
        "orc.row.index.stride", "1000"
    ).option("orc.stripe.size", str(16 << 20)).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids of all documents before it."""
    files = spark.read.orc(path)
    ends = files.groupBy("part").agg(F.sum(F.size("ids")).alias("ids"))
    starts = ends.select(
        "part", F.expr("coalesce(sum(ids) over (order by part rows between unbounded preceding and 1 preceding), 0)").alias("first")
    )  # one row for each range of documents
    return files.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "ids"
    )


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the CRC-32 of the ids as little-endian 32-bit integers."""
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            ends = ids.offsets.to_numpy()
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch(
                [batch["doc_id"], batch["start"], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(digest, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def _encoder(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_to_ids = _text_encoder(tokenizer)
        part, offset = None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [x + _packed([end_id]) for x in texts_to_ids(rows["text"].to_pylist())]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                flat = np.frombuffer(b"".join(ids), np.int32)
                if part != rows["part"][0].as_py():
                    part, offset = rows["part"][0].as_py(), 0
                yield pa.record_batch(
                    [
                        rows["doc_id"],
                        rows["part"],
                        pa.array(offset + ends[:-1], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                    ],
                    names=["doc_id", "part", "offset", "ids"],
                )
                offset += int(ends[-1])

    return encode


def _packed(ids: list[int]) -> bytes:
    """The ids as 32-bit integers; as bytes they take a fraction of a list's memory."""
    return array("i", ids).tobytes()


def _text_encoder(tokenizer: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to packed ids.

    Where the tokenizer drops white space and splits at it, a text's ids are those
    of its words, and most words have been encoded before. Words are kept from
    task to task, up to ``WORDS_KEPT``, or as many as a single text has.
    """
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives this process one core
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(tokenizer)
    plain = lambda texts: [x.ids for x in encoder.encode_batch_fast(texts, add_special_tokens=False)]
    if plain(["a b"])[0] != sum(plain(["a", "b"]), []) or plain([" \n a"]) != plain(["a"]):
        return lambda texts: [_packed(ids) for ids in plain(texts)]
    words = _words.setdefault(tokenizer, {})
    encode_words = _word_encoder(encoder, plain)

    def by_word(texts: list[str]) -> list[bytes]:
        found = []
        for text in texts:
            # str.split takes these four control characters for white space, tokenizers don't.
            split = [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
            new = list(set(split).difference(words))
            if len(words) + len(new) > WORDS_KEPT:
                words.clear()
                new = list(set(split))
            words.update(zip(new, map(_packed, encode_words(new)), strict=True))
            found.append(b"".join(map(words.__getitem__, split)))
        return found

    return by_word


def _word_encoder(encoder, plain: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str]], list[list[int]]]:
    """A function from words to ids that needs only the tokenizer's model for words in Latin letters.

    That holds for tokenizers that ignore case, part a full stop or comma from the
    word before it, and pass the bytes of the rest to the model, each as one character.
    """
    model = encoder.model
    # ASCII letters are the characters of their own bytes.
    characters = lambda word: word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
    alone = lambda word: [token.id for token in model.tokenize(characters(word))]
    samples = ["a", "word", "unbelievable", "qzxjkv", "été", "grün", "señor", "ačžő"]
    stops = dict(zip([".", ",", ".,"], plain([".", ",", ".,"]), strict=True)) | {"": []}
    simple = all(
        plain([form + stop])[0] == alone(word) + ids
        for word in samples
        for form in (word, word.upper(), word.title())
        for stop, ids in stops.items()
    )
    if not simple:
        return plain

    def encode(words: list[str]) -> list[list[int]]:
        found: list[list[int] | None] = []
        seen: dict[str, list[int]] = {}
        for word in words:
            core = word.rstrip(".,")
            stop = stops.get(word[len(core) :])
            core = core.lower()
            if stop is None or not core.isalpha() or max(core) > "\u024f":
                found.append(None)
                continue
            ids = seen.get(core)
            if ids is None:
                ids = seen[core] = alone(core)
            found.append(ids + stop if stop else ids)
        rest = [word for word, ids in zip(words, found, strict=True) if ids is None]
        rest = iter(plain(rest) if rest else [])
        return [next(rest) if ids is None else ids for ids in found]

    return encode
