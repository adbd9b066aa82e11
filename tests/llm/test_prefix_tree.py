"""The conversations are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from squall.llm import prefix_tree, screening

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def sha(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force(rows, others=()):
    """The tree's nodes from a dictionary of all prefixes."""
    turns = {conv: [] for conv in others}
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(conv, []).append((role or "", text or ""))
    members, ends = {}, {}
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
        ends.setdefault(tuple(said), []).append(conv)
    nodes = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^ \t-\r]+", p[-1][1])) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == len(prefix) + 1 for p in below)
        nodes[min(convs), len(prefix)] = (parent, len(convs), children, len(leaves), saved, sha(ends.get(prefix, [])))
    return nodes


def built(spark, rows, others=None):
    ids = None if others is None else spark.createDataFrame([(i,) for i in others], "conv_id long")
    found = prefix_tree.build(spark.createDataFrame(rows, SCHEMA), ids)
    assert tuple(found.columns) == prefix_tree.COLUMNS
    found = found.collect()
    nodes = {(r.conv_id, r.depth): tuple(r)[2:] for r in found}
    assert len(nodes) == len(found)
    return nodes


def test_tree_equals_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(300):
        for turn in range(rng.choice([1, 1, 2, 3, 5, 9])):
            words = rng.choice(["", "one", "one two", "three  four\nfive"]) if turn < 4 or conv % 3 else f"own {conv}"
            rows.append((conv * 7 % 1000, turn * 2, "user" if turn % 2 else "assistant", words, "clash"))
    rng.shuffle(rows)
    assert built(spark, rows) == brute_force(rows)
    others = [1, 2, 3, 2000]
    assert built(spark, rows, others) == brute_force(rows, others)


def test_leaves_are_counted_once_when_the_screen_is_crowded(spark, monkeypatch):
    """With few counters, many prefixes of a single conversation pass for shared ones."""
    monkeypatch.setattr(screening, "MOST_BITS", 11)
    rows = [(conv, turn, "user", "hello" if turn < conv % 4 else f"own {conv}", None) for conv in range(120) for turn in range(12)]
    assert built(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(5, None, None, None, None), (5, 1, "user", " ", None), (6, 0, "", "", None), (6, 1, "user", " ", None), (None, 0, "user", "lost", None),
            (7, 0, "user", "x" * 100_000, None), (8, 0, "user", "x" * 100_000, None), (8, None, "us", "erx", None), (9, 0, "u", "serx", None)]
    assert built(spark, rows) == brute_force(rows)
    assert built(spark, []) == {}
    assert built(spark, [], [4, 3]) == {(3, 0): (None, 2, 0, 1, 0, sha([3, 4]))}


def test_many_conversations_end_at_one_node(spark):
    rows = spark.range(30_000).selectExpr("id + 5 conv_id", "0L turn", "'user' role", "'hello there' text")
    top, root = sorted(map(tuple, prefix_tree.build(rows).collect()), key=lambda r: -r[1])
    assert top == (5, 1, 5, 30_000, 0, 1, 2 * 29_999, sha(range(5, 30_005)))
    assert root == (5, 0, None, 30_000, 1, 1, 2 * 29_999, sha([]))


def test_screen_never_takes_a_repeated_value_for_a_single_one(spark):
    single, repeated = spark.range(50_000).select(F.xxhash64("id")), spark.range(50_000, 51_000).select(F.xxhash64("id"))
    screen = screening.fit(single.union(repeated).union(repeated))

    def values(df):
        return np.array([r[0] for r in df.collect()], np.int64).view(np.uint64)

    assert screen.test(values(repeated)).all()
    assert screen.test(values(single)).mean() < 0.05
