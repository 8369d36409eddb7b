"""One function for each corpus job; each takes ``(spark, folder)`` with the corpus tables.

The jobs read whole tables and return digests of what the operators produce.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm.decontamination import contamination
from curatio.llm.embedding_links import link_embeddings
from curatio.llm.language_id import identify_languages, learn_languages
from curatio.llm.licenses import scan_licenses
from curatio.llm.mixing import mix_sources
from curatio.llm.near_duplicates import near_duplicate_classes
from curatio.llm.neighbours import nearest_neighbours
from curatio.llm.periodic_runs import find_runs
from curatio.llm.repeated_text import remove_repeats
from curatio.llm.sharding import shuffle_into_shards, write_shards
from curatio.llm.token_files import read_token_files, token_digests, write_token_files
from curatio.llm.toxicity import learn_toxicity, score_toxicity
from curatio.sources.checkpoints import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold_of(folds: int) -> Column:
    """The cross-validation fold of a document, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to, and which one stands for it."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def sharded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as 8 globally shuffled shards of equal row counts, read them back and return each document's place."""
    shuffled = shuffle_into_shards(_table(spark, folder, "documents"), shards=8)
    path = f"{checkpoint_dir(spark).rstrip('/')}/shards-{uuid.uuid4().hex}"
    write_shards(shuffled, path)
    sharded = spark.read.schema(shuffled.schema).parquet(path)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of the held-out fifth."""
    docs = _table(spark, folder, "documents")
    model = learn_toxicity(docs.where(_fold_of(5) != 0), _table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (_fold_of(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with all sources at equal weight, in random order."""
    return mix_sources(_table(spark, folder, "documents"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical digest of every document, and the licences that it is or names."""
    return scan_licenses(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(spans, 0L, (total, run) -> total + run.end - run.start)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are passages of benchmark items."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that saw no held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = learn_languages(docs.where(_fold_of(4) != 2))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold_of(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links among all embeddings of one label with a cosine of 0.93 or more, and their components."""
    return link_embeddings(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    embeddings = _table(spark, folder, "embeddings")
    asked = embeddings.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return nearest_neighbours(embeddings, asked)


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's place and digest.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_token_files(_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    return token_digests(read_token_files(spark, path))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each text has, its most repeated one, and digests of all runs and of the text without them."""
    best = F.expr(
        "aggregate(runs, get(runs, 0), (best, run) -> if(run.length * best.period > best.length * run.period, run, best))"
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (
        find_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
