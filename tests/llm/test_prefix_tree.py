"""The tree of common beginnings against brute force; all conversations are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from candlewick.llm import prefix_tree as module
from candlewick.llm.prefix_tree import end_digests, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, path string, shard int"


def brute_force(built):
    having = defaultdict(list)
    for c, turns in built.items():
        for k in range(len(turns) + 1):
            having[turns[:k]].append(c)
    children = Counter(node[:-1] for node in having if node)
    leaves, saved = Counter(), Counter()
    for node, members in having.items():
        for k in range(len(node) + 1):
            leaves[node[:k]] += not children[node]
            saved[node[:k]] += (len(members) - 1) * len(node[-1][1].split()) if node else 0
    nodes = {(min(m), len(n), min(having[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n]) for n, m in having.items()}
    return nodes, {(min(m), len(n), c) for n, m in having.items() for c in m if len(built[c]) == len(n)}


@pytest.mark.parametrize("shard", [1, 7, 2048])
def test_tree_over_shards(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD_CONVERSATIONS", shard)
    rnd, built, rows = random.Random(shard), {}, []
    for c in rnd.sample(range(-50, 1000), 90):
        turns = tuple((rnd.choice(["user", ""]), rnd.choice(["yes", "no no", "", "three\tmore words"])) for _ in range(rnd.randrange(5)))
        built[c] = turns
        rows += [(c, k if k else None, r or None, t or None, "x", 1) for k, (r, t) in enumerate(turns)]
    built |= {5000: (("user", "long " * 9000),), 5001: (("user", "long " * 9000),), 6000: (("user", "yes"),) * 3000}
    rows += [(5000, 1, "user", "long " * 9000, "x", 1), (5001, 1, "user", "long " * 9000, "x", 1), (None, 1, "user", "yes", "x", 1)]
    rows += [(6000, k, "user", "yes", "x", 1) for k in range(3000)]
    rnd.shuffle(rows)
    some_long = {c: t for c, t in built.items() if c != 6000}
    turns = spark.createDataFrame(rows, SCHEMA)
    nodes, ends = prefix_tree(turns.where("conv_id <> 6000"), spark.createDataFrame([(c,) for c in some_long], "conv_id long"))
    want_nodes, want_ends = brute_force(some_long)
    assert sorted(map(tuple, nodes.collect()), key=str) == sorted(want_nodes, key=str)
    assert {tuple(r) for r in ends.collect()} == want_ends
    assert prefix_tree(turns.where("conv_id = 6000"))[0].count() == 3001


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 2, "user", "b", "", 0), (1, 2, "user", "b", "", 0), (1, None, "user", "a", "", 0), (2, 1, "user", "a", "", 0), (2, 1, "user", "b", "", 0)]
    nodes, _ = prefix_tree(spark.createDataFrame(rows, SCHEMA))
    assert nodes.where("depth = 0").first().n_convs == 2
    assert nodes.agg({"depth": "max"}).first()[0] == 3
    nodes, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == end_digests(ends).count() == 0


def test_digests_go_on_over_batches(spark):
    members = {(1, 0): list(range(0, 50_000, 3)), (1, 1): [7], (2, 1): [-5, 2, 10]}
    ends = spark.createDataFrame([(*node, m) for node, ms in members.items() for m in reversed(ms)], "conv_id long, depth long, member long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    try:
        found = {(r.conv_id, r.depth): r.ends_sha256 for r in end_digests(ends).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {node: hashlib.sha256(",".join(map(str, ms)).encode()).hexdigest() for node, ms in members.items()}
