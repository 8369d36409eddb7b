"""Near-duplicate classes against a comparison of all pairs; texts are made up."""

import random

import numpy as np
import pytest

from curatio.llm import near_duplicates
from curatio.llm.near_duplicates import SIMILARITY, Weights, common_shingles, near_duplicate_classes, weighted_jaccard


def variants(count, changes, words=400, seed=1):
    """Texts that each differ from one base text in some words of their own."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(10**6)}" for _ in range(words)]
    texts = []
    for i in range(count):
        text = base.copy()
        for at in draw.sample(range(0, words, 6), changes):
            text[at] = f"x{i}"
        texts.append(" ".join(text))
    return texts


def plain_classes(docs, texts):
    weights = Weights(*common_shingles(docs))
    shingles = [weights.of(text) for text in texts]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if classes[i] != classes[j] and weighted_jaccard(shingles[i], shingles[j]) >= SIMILARITY:
                least, other = sorted((classes[i], classes[j]))
                classes = [least if c == other else c for c in classes]
    return classes


@pytest.mark.parametrize("changes", [4, 5, 6])
def test_no_link_is_lost_around_the_threshold(spark, monkeypatch, changes):
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    texts = variants(150, changes) + variants(30, 2, words=100, seed=2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain_classes(docs, texts)


def test_fewer_links_than_texts_leave_a_block(spark, monkeypatch):
    handed_on = []
    links = near_duplicates._remaining_links
    monkeypatch.setattr(near_duplicates, "_remaining_links", lambda *x: handed_on.append(links(*x)) or handed_on[-1])
    for count in (100, 200):
        docs = spark.createDataFrame(list(enumerate(variants(count, 6))), "doc_id long, text string")
        near_duplicate_classes(docs).collect()
    assert [links.count() < 9 * count for links, count in zip(handed_on, (100, 200), strict=True)] == [True, True]


def test_similarities_of_one_text_with_all():
    draw = np.random.default_rng(4)
    texts = [(np.unique(draw.integers(0, 60, 40)).astype(np.uint64),) for _ in range(20)]
    texts = [(found, draw.random(len(found)) + 0.1) for (found,) in texts]
    similar = near_duplicates._similarities(texts)
    for i, text in enumerate(texts):
        assert np.allclose(similar(i), [weighted_jaccard(text, other) for other in texts])
