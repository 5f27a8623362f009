"""The conversation trie against plain Python, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from caseflow.llm.queries import shared_beginnings
from caseflow.llm.tree_totals import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def _expected(rows, ids):
    own = {c: [] for c in ids}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(own.items()):
        path = tuple(t[2:] for t in sorted(turns))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path):
        below = [totals(p) for p in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    return sorted((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), *totals(p),
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p in members)


def _found(spark, rows, ids):
    result = shared_beginnings(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return sorted(tuple(r) for r in result.collect())


def test_trie_equals_a_plain_version(spark):
    rng, rows = random.Random(2), []
    for conv_id in range(-3, 120):
        # Few different turns, so beginnings are shared to all depths.
        for turn in range(rng.randint(1, 7)):
            rows.append((conv_id * 977, turn * 600, rng.choice(["user", None]), rng.choice(["é", "b", "b", None]), 1, "x"))
    rows += [(5, None, "user", "first", 1, "x"), (5, 0, "user", "b", 1, "x"), (None, 0, "user", "lost", 1, "x")]
    rows += [(6, 3, "user", "repeated", 1, "x")] * 3
    rows += [(7, turn, "user", "long" * (turn % 3), 1, "x") for turn in range(300)]
    rows += [(200_000 + i, 0, "user", "the same", 1, "x") for i in range(12_000)]
    ids = [-5, 6, 10**12]
    assert _found(spark, rows, ids) == _expected(rows, ids)


def test_odd_tables(spark):
    assert _found(spark, [], []) == []
    assert _found(spark, [], [4, 2]) == _expected([], [4, 2])


def test_subtree_totals_of_random_trees(spark):
    rng = random.Random(3)
    parents = {0: None, **{i: max(0, i - 1 - int(rng.expovariate(0.7))) for i in range(1, 600)}}
    depth, total, children = {}, dict.fromkeys(parents, 0), dict.fromkeys(parents, 0)
    leaves = dict.fromkeys(parents, 0)
    for node, parent in parents.items():
        depth[node] = 0 if parent is None else depth[parent] + 1
        if parent is not None:
            children[parent] += 1
    for node in parents:
        at = node
        while at is not None:
            total[at] += node
            leaves[at] += children[node] == 0
            at = parents[at]
    frame = spark.createDataFrame([(n, p, depth[n], n) for n, p in parents.items()], "node long, parent long, depth int, v int")
    got = {r.node: (r.n_children, r.n_leaves, r.v) for r in subtree_totals(frame, ["v"]).collect()}
    assert max(depth.values()) > 100 and got == {n: (children[n], leaves[n], total[n]) for n in parents}
