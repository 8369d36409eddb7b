"""The prefix trie against plain Python on made-up chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

from curatio.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, high string"


def plain_trie(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        size = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * size
        parent = members[node[:-1]][0] if node else None
        counts = (len(members[node]), len(children[node]), leaves[node], saved[node])
        rows.append((members[node][0], len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def test_trie_equals_plain_python(spark):
    draw = random.Random(3)
    made = {0: [], 7: []}
    for conv_id in range(1, 400):  # a third are copies of one conversation; some are long
        turns = [(draw.choice(["user", ""]), draw.choice(["", "é", "go on"])) for _ in range(draw.choice([1, 2, 3, 4, 5, 8, 9, 30]))]
        made[conv_id] = [("user", "hello")] * 6 if conv_id % 3 == 0 else turns
    rows = [(c, i or None, r or None, t or None, "x", None) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*made, 7]], "conv_id long")
    assert Counter(map(tuple, conversation_trie(turns, ids).collect())) == plain_trie(made)


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a", "", "")] * 2 + [(None, 1, "user", "a", "", "")], TURNS)
    expected = plain_trie({1: [("user", "a")] * 2})
    assert Counter(map(tuple, conversation_trie(turns).collect())) == expected


def test_no_conversations_make_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
