"""The trie of shared beginnings against a plain one, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from tidemark.llm import prefix_trie
from tidemark.llm.digests import digest_of_sorted
from tidemark.llm.jobs import shared_beginnings

TURNS = "conv_id long, turn int, role string, text string, depth string"  # one column more, with a clashing name


def plain_nodes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
            if depth:
                children[tuple(said[: depth - 1])].add(tuple(said[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    found = set()
    for node, own in members.items():
        ending = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ending.encode()).hexdigest()))
    return found


def rows_of(conversations):
    return [(c, i, role, text, None) for c, said in conversations.items() for i, (role, text) in enumerate(said)]


def test_nodes_match_a_plain_trie_over_many_shards(spark):
    rng = random.Random(1)
    made = {c: [("user", " ".join("ab"[: rng.randrange(3)])) for _ in range(rng.randrange(7))] for c in range(400)}
    made |= {c: [("user", "hello there"), ("assistant", "hi")] for c in range(1000, 1300)}  # a third are copies
    made |= {5000: [("user", "on and on")] * 2000, 5001: [("user", "on and on")] * 1999}
    turns = spark.createDataFrame(rows_of(made), TURNS)
    names = spark.createDataFrame([(c,) for c in made], "conv_id long")
    settings = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = [tuple(r) for r in shared_beginnings(turns, names).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found) == len(set(found)) and set(found) == plain_nodes(made)


def test_null_and_repeated_turns_and_empty_tables(spark):
    rows = [(1, 1, "user", "b", None), (1, None, None, None, None), (2, 7, "user", "b", None), (2, 3, "", "", None), (3, 0, "x", "a", None), (3, 0, "x", "a", None), (None, 0, "x", "a", None)]
    turns = spark.createDataFrame(rows, TURNS)
    found = {tuple(r) for r in shared_beginnings(turns, turns.select("conv_id")).collect()}
    assert found == plain_nodes({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("x", "a"), ("x", "a")]})
    assert shared_beginnings(turns.limit(0), turns.select("conv_id").limit(0)).count() == 0


def test_double_array_leads_from_each_parent_to_its_own_children():
    rng = np.random.default_rng(3)
    sequences = sorted({tuple(rng.integers(0, 50, rng.integers(0, 6))) for _ in range(3000)})
    length = np.array([len(s) for s in sequences])
    start, ids = np.cumsum(length) - length, np.array([i for s in sequences for i in s])
    trie = prefix_trie.pack(ids, start, length)
    reached = {}
    for sequence in sequences:
        node = np.zeros(1, np.int64)
        for depth, step in enumerate(sequence, 1):
            node = trie.child(node, np.array([step]))
            assert reached.setdefault(int(node[0]), sequence[:depth]) == sequence[:depth]
    assert len(set(reached.values())) == len(reached) == (trie.check >= 0).sum() - 1


def test_digests_of_large_groups_are_whole(spark):
    rows = spark.range(30_000).selectExpr("if(id % 3 = 0, concat('g', id), 'large') name", "id - 10 value")
    found = dict(map(tuple, digest_of_sorted(rows, "name", "value").collect()))
    large = ",".join(str(i - 10) for i in range(30_000) if i % 3)
    assert len(found) == 10_001 and found["large"] == hashlib.sha256(large.encode()).hexdigest() and found["g3"] == hashlib.sha256(b"-7").hexdigest()
