"""The prefix tree against a plain one.  All conversations are made up for these tests."""

import hashlib
import random

import pytest

from gridscore.llm import prefix_tree as tree


def plain(conversations):
    """Every node with its figures, each found by looking at all others."""
    paths = {c: [((r or ""), (t or "")) for r, t in turns or []] for c, turns in conversations}
    members = {}
    for c, turns in paths.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    out = []
    for node, convs in members.items():
        under = [other for other in members if other[:len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        leaves = [u for u in under if not any(o[:len(u)] == u and len(o) > len(u) for o in under)]
        saved = sum((len(members[u]) - 1) * len(u[-1][1].encode().split()) for u in under if u)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def conversations(seed):
    rng = random.Random(seed)
    turns = [("user", "hi there"), ("assistant", "yes no \x1c ok"), (None, None), ("", "a b\tc"), ("user", "")]
    common = [("user", "the same opening")]
    rows = [(n, rng.choice([common, common * 2, []]) + rng.choices(turns, k=rng.randint(0, 4))) for n in range(150)]
    rows += [(200 + n, common + [("user", f"turn {i}") for i in range(60 - n)]) for n in range(4)]  # long ones
    rows += [(300 + n, common * 3) for n in range(40)] + [(400, None), (401, [])]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("most", [tree.COMPONENT_NODES, 12])
def test_matches_a_plain_tree(spark, monkeypatch, most):
    monkeypatch.setattr(tree, "COMPONENT_NODES", most)
    rows = conversations(8)
    table = spark.createDataFrame([(*r, b"x") for r in rows] + [(None, [], b"x")],
                                  "conv_id long, turns array<struct<role: string, text: string>>, node binary")
    assert sorted((tuple(r) for r in tree.prefix_tree(table).collect()), key=str) == plain(rows)


def test_subtree_sums():
    rng = random.Random(9)
    for n in (0, 1, 2, 500):
        parents = [rng.randrange(-1, i) if i % 3 else i - 1 for i in range(n)]
        values = [(rng.randrange(9), 1) for _ in parents]
        want = [list(v) for v in values]
        for node in reversed(range(n)):
            if parents[node] >= 0:
                want[parents[node]] = [a + b for a, b in zip(want[parents[node]], want[node])]
        assert tree.subtree_sums(parents, values) == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")
    assert tree.prefix_tree(empty).count() == 0
