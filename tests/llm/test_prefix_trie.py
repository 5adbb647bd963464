"""The trie of conversations, against a plain one over made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from jobsift.llm import prefix_trie


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        ends[turns].append(str(conv))
        for i in range(len(turns) + 1):
            members[turns[:i]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for i in range(len(node) + 1):
            leaves[node[:i]] += not children[node]
            saved[node[:i]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, own in members.items())


def found(spark, rows, ids=None):
    turns = prefix_trie.turn_ids(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"))
    ids = None if ids is None else spark.createDataFrame([(x,) for x in ids], "conv_id long")
    return sorted(tuple(-1 if x is None else x for x in r) for r in prefix_trie.prefix_trie(turns.repartition(5), ids).collect())


def test_shared_beginnings_of_short_and_long_conversations(spark):
    rng = random.Random(7)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "a b", "ça va", "", "one  two\tthree"]))
    long = [say() for _ in range(300)]
    conversations = {}
    for i in range(-3, 200):
        start = long[:rng.choice([0, 1, 2, 4, 5, 8, 30, 300])] if i % 2 else []
        conversations[i] = tuple(start + [say() for _ in range(rng.randint(0, 6))])
    # One conversation is repeated by thousands of others.
    conversations |= {i: tuple(long[:5]) for i in range(1000, 6000)}
    rows = [(c, i, role, text, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    assert found(spark, rows, conversations) == plain_trie(conversations)


def test_odd_rows(spark):
    # A missing turn number comes first, a missing role or text is empty, a repeated row is a turn.
    rows = [(1, 2, "user", "b", None), (1, None, None, None, None), (2, None, "", "", None), (2, 9, "user", "b", None), (2, 9, "user", "b", None), (None, 1, "user", "a", None)]
    turns = {1: (("", ""), ("user", "b")), 2: (("", ""), ("user", "b"), ("user", "b"))}
    assert found(spark, rows) == plain_trie(turns)
    assert found(spark, rows, [1, 2, 2, 3, None]) == plain_trie({**turns, 3: ()})
    assert found(spark, []) == []
    assert found(spark, [], [4]) == plain_trie({4: ()})
