"""Periodic runs against plain Python on made-up words."""

import random

import pytest

from curatio.llm.jobs import run_digests
from curatio.llm.periodic_runs import find_runs, word_runs


def plain_runs(words, repeats, least_words):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_words, repeats * period):
                stretch = words[start : start + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize(("repeats", "least_words"), [(4, 6), (2, 2), (3, 5)])
def test_runs_equal_a_search_of_all_periods(repeats, least_words):
    draw = random.Random(repeats)
    for _ in range(1500):
        words = [b"%d" % draw.randint(0, draw.choice([0, 1, 1, 2, 3])) for _ in range(draw.randint(0, 60))]
        if words and draw.random() < 0.6:
            start = draw.randrange(len(words))
            period = 1 + (len(words) - start) // draw.randint(3, 9)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        assert word_runs(words, repeats, least_words) == plain_runs(words, repeats, least_words)


def test_a_long_text_of_one_phrase_is_one_run():
    phrase = [b"%d" % i for i in range(30_000)]
    assert word_runs(phrase * 5 + phrase[:7]) == [(0, 150_007, 30_000)]


def test_odd_texts_and_columns(spark):
    texts = [None, "", " \t\n", "one", "no break " * 6, "a b " * 4 + "c", "x " + "a b " * 3, "É " * 5, "end. " * 6 + "é"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in find_runs(docs.unionAll(docs)).collect()}
    assert [rows[i].n_words for i in range(len(texts))] == [0, 0, 0, 1, 6, 9, 7, 5, 7]
    assert {i: [tuple(x) for x in r.runs] for i, r in rows.items() if r.runs} == {4: [(0, 6, 1)], 5: [(0, 8, 2)], 8: [(0, 6, 1)]}
    assert [rows[i].collapsed for i in (0, 4, 5, 6, 8)] == ["", "no break", "a b c", "x a b a b a b", "end. é"]
    assert find_runs(docs).count() == len(texts) and find_runs(docs.limit(0)).count() == 0


def test_digests_name_the_most_repeated_run(spark):
    text = "a b " * 4 + "x " + "c " * 8 + "y " + "d " * 8
    row = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 9, 8, 1, 8000)
    assert row[1][:6] == (2, 0, None, None, None, None) and row[1].runs_sha256 == row[1].collapsed_sha256
