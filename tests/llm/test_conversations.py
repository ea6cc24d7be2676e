import hashlib
from collections import defaultdict

import pytest

from ledgerline.llm import conversations as module
from ledgerline.llm.conversations import conversation_tree

# All turns are made up for the test.
TURNS = "conv_id long, turn int, role string, text string, depth int, key string, conv string, block int"


def table(spark, convs):
    rows = [(c, i, role, text, 9, "x", "y", 3) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


def expected(convs):
    """The tree by plain loops: each sequence of first turns with its members."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (n - 1) * (len((node[-1][1] or "").encode()) if node else 0) + sum(saved[c] for c in children[node])
        ends = sorted(c for c in members[node] if len(convs[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, n, len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("block", [1024, 3])
def test_tree_matches_plain_loops(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_TURNS", block)
    a, b, c = ("user", "hello"), ("assistant", "hé"), ("user", "")
    convs = {1: [a, b, c], 2: [a, b], 3: [a, b, c, a, b], 4: [b], 9: [a, b, c, a, a], 12: [a, b], 70_000: [a, b],
             5: [a] * 40, 6: [a] * 39 + [b], 7: [a] * 40}
    assert found(conversation_tree(table(spark, convs))) == expected(convs)


def test_turnless_conversations_end_at_the_root(spark):
    convs = {3: [("user", "x" * 100_000)], 2: [], 11: []}
    ids = spark.createDataFrame([(2,), (3,), (11,), (11,)], "conv_id long")
    assert found(conversation_tree(table(spark, convs), ids)) == expected(convs)
    assert conversation_tree(table(spark, {})).count() == 0
    assert found(conversation_tree(table(spark, {}), ids.where("conv_id = 2"))) == expected({2: []})


def test_null_turns_come_first_and_nulls_count_as_empty(spark):
    rows = [(1, None, "user", None), (1, 0, None, "a"), (2, 5, "user", ""), (2, 8, "", "a"), (2, 8, "", "a")]
    tree = conversation_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert found(tree) == expected({1: [("user", ""), ("", "a")], 2: [("user", ""), ("", "a"), ("", "a")]})
