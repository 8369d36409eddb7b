"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from curatio.llm import language_id, sharding, token_files
from curatio.llm.components import connected_components
from curatio.llm.decontamination import contamination, drop_contaminated
from curatio.llm.embedding_links import buckets, link_embeddings
from curatio.llm.jobs import sharded_corpus
from curatio.llm.language_id import fit_language_model, has_letter, identify_languages, ngram_counts
from curatio.llm.licenses import TEXTS, scan_licenses
from curatio.llm.mixing import mix_sources
from curatio.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from curatio.llm.repeated_text import remove_repeats
from curatio.llm.sharding import shuffle_into_shards
from curatio.llm.token_files import read_token_files, token_digests, write_token_files
from curatio.llm.toxicity import fit_toxicity, fold, score_toxicity

DOCS = "doc_id long, text string, source string, shard string, copy string"
WORDS = [a + b + c for a in "bdfgkl" for b in "aeiou" for c in ("n", "r", "st", "mp")]


def made_text(seed, words):
    """Made-up prose for these tests."""
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def documents(spark, texts):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


ODD = [None, "", " . ", "one", "É" * 300, made_text(1, 9000)]


def test_shards_are_even_gapless_and_reproducible(spark):
    docs = documents(spark, [*ODD, *[made_text(i % 5, 30) for i in range(60)]])
    docs = docs.unionAll(docs.where("doc_id < 5"))
    rows = shuffle_into_shards(docs, shards=4, bucket_bytes=2000).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert len(rows) == 71 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(x == list(range(len(x))) for x in slots.values())
    again = shuffle_into_shards(docs.repartition(5), shards=4, bucket_bytes=2000).collect()
    place = lambda found: Counter((r.doc_id, r.shard, r.slot) for r in found)
    assert place(rows) == place(again)
    assert shuffle_into_shards(docs.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_rows", [sharding.BROADCAST_ROWS, 0])
def test_copies_of_a_frequent_row_are_spread_over_all_shards(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(sharding, "BROADCAST_ROWS", broadcast_rows)
    texts = [(-1, "frequent")] * 1300 + [(i, "rare") for i in range(2600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = shuffle_into_shards(docs, shards=4, bucket_bytes=20_000).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted(texts)
    assert {4 * r.slot + r.shard for r in rows} == set(range(3900))
    stretches = Counter((4 * r.slot + r.shard) // 390 for r in rows if r.doc_id == -1)
    assert len(stretches) == 10 and all(80 < n < 180 for n in stretches.values())


def test_sharded_corpus_is_written_and_read_back(spark, scratch_dir):
    texts = [*ODD, *[made_text(i, 30) for i in range(60)]]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    checkpoints = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    earlier = set(checkpoints.glob("shards-*"))
    rows = sharded_corpus(spark, scratch_dir).collect()
    (written,) = set(checkpoints.glob("shards-*")) - earlier
    found = {}
    for shard in range(8):
        for file in written.glob(f"shard={shard}/*.parquet"):
            part = pq.ParquetFile(file).read(["doc_id", "text", "slot"]).to_pylist()
            assert [r["slot"] for r in part] == sorted(r["slot"] for r in part)
            found |= {r["doc_id"]: (r["text"], shard, r["slot"]) for r in part}
    assert {i: text for i, (text, _, _) in found.items()} == dict(enumerate(texts))
    assert {r.doc_id: (r.shard, r.slot) for r in rows} == {i: (shard, slot) for i, (_, shard, slot) in found.items()}
    assert len(rows) == len(texts) and all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)


def test_mixing_reaches_target_shares(spark):
    docs = documents(spark, [f"text {i}" for i in range(6000)])
    mixed = mix_sources(docs, {"s0": 3.0, "s1": 1.0})
    found = Counter(r.source for r in mixed.select("source").collect())
    assert set(found) == {"s0", "s1"} and abs(found["s0"] / sum(found.values()) - 0.75) < 0.03
    assert abs(sum(found.values()) - docs.where("source in ('s0', 's1')").count()) < 300
    assert {r.source for r in mix_sources(docs).select("source").distinct().collect()} == {None, "s0", "s1", "s2"}
    assert mix_sources(docs.limit(0)).count() == 0


def test_licenses_by_canonical_text(spark):
    mit = Path(TEXTS, "MIT.txt").read_text()
    shouted = "MIT License\n\nCopyright (c) 2020 Someone\n\n" + mit.upper().replace("\n", "\r\n").replace(",", " ")
    texts = [*ODD, mit, shouted, mit + " more", "My code.\nReleased under the MIT licence.\nBye"]
    found = {(r.doc_id, r.line): r.license for r in scan_licenses(documents(spark, texts)).collect()}
    n = len(ODD)
    assert len([k for k in found if k[1] == 0]) == len(texts)
    assert {k: v for k, v in found.items() if v} == {(n, 0): "MIT", (n + 1, 0): "MIT", (n + 3, 2): "MIT"}


def test_whole_texts_of_long_licenses(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = [Path(TEXTS, f"{name}.txt").read_text(encoding="utf-8") for name in names]
    terms = texts[0].partition("APPENDIX")[0]
    changed = texts[3].upper().replace("\n", "\r\n")
    found = {r.doc_id: r.license for r in scan_licenses(documents(spark, [*texts, terms, changed, texts[2][:9000]])).where("line = 0").collect()}
    assert [found[i] for i in range(len(found))] == [*names, "Apache-2.0", "GPL-3.0", None]


def test_long_licenses_are_found_at_any_line_width(spark):
    texts = []
    for path in sorted(TEXTS.glob("*.txt")):
        paragraphs = re.split(r"\n\s*\n", path.read_text(encoding="utf-8"))
        if sum(map(len, paragraphs)) > 5000:
            texts += [(f"{path.stem} {width}", "\n\n".join(textwrap.fill(x, width) for x in paragraphs)) for width in (47, 60, 100, 9999)]
    found = scan_licenses(spark.createDataFrame(texts, "doc_id string, text string")).where("line = 0").collect()
    assert len(found) == len(texts) > 40 and [r.doc_id for r in found if r.license != r.doc_id.split()[0]] == []


def test_contamination_equals_brute_force(spark):
    items = [made_text(100, 25), made_text(101, 6), "Été À la plage", None, "..."]
    leaks = [made_text(2, 20) + " " + items[0].upper().replace(" ", ", ") + " end", "x " + items[1], "ÉTÉ À la plage", "Été À LA plage!", items[0][:40]]
    texts = [*ODD, *leaks, *leaks]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    for row in contamination(docs, benchmark).collect():
        said, hit, ids = words(texts[row.doc_id]), set(), set()
        for i, item in enumerate(items):
            whole = words(item)
            for window in [whole[a : a + 10] for a in range(max(1, len(whole) - 9))] if whole else []:
                for a in range(len(said) - len(window) + 1):
                    if said[a : a + len(window)] == window:
                        hit.update(range(a, a + len(window)))
                        ids.add(str(i))
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(said), len(hit), sorted(ids), bool(hit)), texts[row.doc_id]
    assert drop_contaminated(docs, benchmark).count() == len(texts) - 2 * 3


def test_repeats_equal_brute_force(spark):
    shared = made_text(7, 120)
    texts = [*ODD, shared + "!" + made_text(8, 50), made_text(9, 50) + shared, "ab" * 300, "c" * 201, "d" * 200, made_text(10, 60), made_text(10, 60), shared[90:500] + "é"]
    data = [(t or "").encode() for t in texts]
    starts = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    for row in remove_repeats(documents(spark, texts)).collect():
        text = data[row.doc_id]
        gone = {b for i in range(len(text) - 199) if starts[text[i : i + 200]] > 1 for b in range(i, i + 200)}
        assert bytes(row.kept) == bytes(x for i, x in enumerate(text) if i not in gone), row.doc_id
        assert row.n_bytes == len(text) and {b for s in row.spans for b in range(s.start, s.end)} == gone
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_near_duplicates_are_grouped(spark):
    base = made_text(20, 200).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(10, 150, 2)]
    texts = [*ODD, *near, " ".join(base), " ".join(base), "", *[made_text(i, 80) for i in range(30, 60)]]
    docs = documents(spark, texts)
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    group = range(len(ODD), len(ODD) + len(near) + 2)
    assert {classes[i] for i in group} == {len(ODD)} and classes[0] == classes[1] == classes[group[-1] + 1] == 0
    assert all(classes[i] == i for i in range(2, len(texts)) if i not in group and texts[i])
    kept = drop_near_duplicates(docs.unionAll(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values())) and kept.columns == docs.columns


def test_embedding_links_equal_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(40, 24))
    vectors = [(centres[i % 40] + random_.normal(size=24) * 0.22).astype(np.float32).tolist() for i in range(600)]
    vectors += [vectors[0]] * 300 + [[0.0] * 24, None, [float("nan")] * 24, [None] * 24]
    labels = [None if i == 5 else i % 2 for i in range(len(vectors))]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    found = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([np.zeros(24) if i >= 900 else np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors)])
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.93) & same & ~np.eye(len(rows), dtype=bool)
    expected = linked.sum(axis=1)
    assert len(found) == len(rows) and sum(found[i].n_links for i in found) >= 0.99 * expected.sum() > 0
    assert all(found[i].n_links <= expected[i] for i in found)
    assert all(found[i].kept == (found[i].component_id == i) for i in found)


@pytest.mark.parametrize("size", [64, 256, 768])
def test_vectors_at_the_least_cosine_meet_whatever_their_width(size):
    random_ = np.random.default_rng(4)
    one, other = random_.normal(size=(2, 2000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    close = 0.93 * one + np.sqrt(1 - 0.93**2) * other
    met = [bool(set(a) & set(b)) for a, b in zip(buckets(one, 1).tolist(), buckets(close, 1).tolist(), strict=True)]
    assert np.mean(met) >= 0.95  # 0.96 is expected; the rest is chance


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(50, 50), (60, 61)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 if i <= 20 else 21 for i in range(41)}, 60: 60, 61: 60}


def test_toxicity_sees_through_disguise(spark):
    # Made-up labels: "scoundrel" marks the toxic texts.
    labelled = [(made_text(i, 40) + (" you scoundrel" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = fit_toxicity(labelled)
    assert fold("Sc0undrel, ѕсоundrel") == " scoundrel  scoundrel "
    texts = [*ODD, made_text(900, 40), "a sc0undrel", "SСOUNDRELS, " + made_text(901, 20)]
    found = {r.doc_id: r.toxicity for r in score_toxicity(documents(spark, texts), model).collect()}
    assert [found[i] >= 0.5 for i in range(len(texts))] == [False] * (len(texts) - 2) + [True] * 2


def test_languages(spark):
    english, german = "the cat sat on that mat with another hat".split(), "der hund und die katze sind nicht im haus".split()
    text = lambda words, i: " ".join(random.Random(i).choices(words, k=12))
    model = fit_language_model([(text(english, i), "en") for i in range(150)] + [(text(german, i), "de") for i in range(150)])
    texts = [None, "", "12 !", text(english, 999), text(german, 999).upper()]
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in identify_languages(documents(spark, texts), model).collect()}
    assert [found[i][0] for i in range(5)] == ["und", "und", "und", "en", "de"] and all(0 <= s <= 1 for _, s in found.values())


def test_character_counts_of_long_texts(monkeypatch):
    text = made_text(3, 4000) + "ßé½ Ω"
    whole = ngram_counts(text)
    monkeypatch.setattr(language_id, "PIECE", 1000)
    assert all(np.array_equal(a, b) for a, b in zip(whole, ngram_counts(text), strict=True))
    assert whole[1].sum() == 3 * (len(text) + 2) - 3
    monkeypatch.undo()
    tracemalloc.start()
    ngram_counts("many words " * 900_000)
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()


def test_signs_are_no_letters():
    assert [has_letter(x) for x in ("½ ² Ⅷ 7_", "½x", "ß", "語")] == [False, True, True, True]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, scratch_dir, name):
    from tokenizers import Tokenizer

    tokenizer = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    texts = [*ODD, "It's A.B,, c\x1cd  Größe 12.5\n\tSEÑOR İx", *[made_text(i, 50) for i in range(20)]]
    write_token_files(documents(spark, texts), f"{scratch_dir}/tokens", tokenizer, end_id=1)
    found = {r.doc_id: r for r in token_digests(read_token_files(spark, f"{scratch_dir}/tokens")).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_digest_of_kept_text_is_sha256_of_bytes(spark):
    row = remove_repeats(documents(spark, ["only one"])).first()
    assert hashlib.sha256(bytes(row.kept)).hexdigest() == hashlib.sha256(b"only one").hexdigest()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_kept_words_are_bounded_within_a_batch(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "WORDS_KEPT", 300)
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    texts = [made_text(seed, 100) + f" {seed}" for seed in range(40)]
    ids = token_files._text_encoder(tokenizer)(texts)
    assert len(token_files._words[tokenizer]) <= 300
    whole = Tokenizer.from_str(tokenizer)
    assert [np.frombuffer(x, np.int32).tolist() for x in ids] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
