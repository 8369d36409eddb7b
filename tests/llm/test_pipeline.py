"""The whole corpus preparation on small made-up tables."""

import random
from collections import Counter

from corpus_pipeline import STAGES, run
from pyspark.sql import functions as F

from curatio.llm import mixing

CLEAN = [a + b for a in ("ba", "de", "fi", "go", "lu", "mer", "nos") for b in ("tan", "rel", "mint", "dor", "sup", "lag")]
FOUL = ["vilgrunt", "skaggot", "morblek"]  # made up for the test, as are all texts


def corpus():
    draw = random.Random(8)
    texts = [" ".join(draw.choices(CLEAN, k=60)) for _ in range(200)]
    toxic = [" ".join(draw.choices(CLEAN, k=40) + draw.choices(FOUL, k=8)) for _ in range(60)]
    item = " ".join(draw.choices(CLEAN, k=15))
    return texts, toxic, item


def test_each_stage_takes_out_what_it_should(spark, scratch_dir):
    texts, toxic, item = corpus()
    copies = [texts[0]] * 5 + [texts[1] + " more"]
    every = [*texts, *toxic, *copies, f"{texts[2]} {item} {texts[3]}", None, ""]
    rows = [(i, text, f"s{i % 2}", "mine", i, "x", float(i)) for i, text in enumerate(every)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, toxicity string, copy long, copies string, row double")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i >= len(texts))) for i in range(len(texts) + len(toxic))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = run(spark, scratch_dir)
    assert found.columns == [*docs.columns, "shard", "slot"]
    kept = {r.doc_id: r for r in found.collect()}
    assert all(tuple(r)[:7] == rows[i] for i, r in kept.items())
    expected = {i for i in range(len(texts))} | {len(every) - 2}
    assert kept.keys() <= expected and len(kept) > 0.5 * len(expected)  # mixing draws about 0.63 of equal sources

    decided = docs
    for _, stage in STAGES[:3]:
        decided = stage(spark, decided, scratch_dir)
    assert {r.doc_id for r in decided.collect()} == expected


def test_copies_of_a_row_are_made_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 10)
    rows = [("a", 1, 35), ("b", 2, 10), ("c", 3, 0), ("d", 4, 11), ("e", 5, 1)]
    counted = spark.createDataFrame(rows, "row string, draw long, copies long")
    found = Counter((r.row, r.copy) for r in mixing._copies(counted).collect())
    assert found == Counter((row, i) for row, _, copies in rows for i in range(1, copies + 1))


def test_a_source_of_one_document_is_repeated_to_its_share(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") == 0, "rare").otherwise("b").alias("source"))
    rare = mixing.mix_sources(docs).where("source = 'rare'")
    assert 9_000 < rare.count() == rare.select("copy").distinct().count() < 11_000
