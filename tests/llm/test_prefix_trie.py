"""The prefix tree against one built from whole conversations. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from hirescope.llm.prefix_trie import prefix_tree


def brute(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        inside = [below(c) for c in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        return sum(i[0] for i in inside) or 1, sum(i[1] for i in inside) + (len(members[node]) - 1) * size

    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *below(node),
               hashlib.sha256(ends.encode()).hexdigest())


def made(n, seed):
    rng = random.Random(seed)
    out = {7 * i: [(rng.choice(["user", "assistant"]), rng.choice(["", "Hi", "Ünd"])) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))] for i in range(n)}
    # A third of all conversations is the same one.
    out |= {c: [("user", "same"), ("assistant", "again")] for c in list(out)[::3]}
    return out


@pytest.mark.parametrize("n, partitions", [(0, 3), (1, 3), (400, 1), (400, 8), (400, 97)])
def test_tree_equals_brute_force(spark, n, partitions):
    conversations = made(n, n + partitions)
    rows = [(c, i, role or None, text or None, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(r) for r in prefix_tree(turns.repartition(4), ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted(found, key=key) == sorted(brute(conversations), key=key)


def test_turns_without_id_or_order(spark):
    rows = [(None, 1, "user", "lost"), (5, 2, "user", "b"), (5, None, "user", "a"), (6, 1, "user", "a")]
    found = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in found.collect()) == [(0, 5, 2), (1, 5, 2), (2, 5, 1)]
