"""The prefix tree against plain dictionaries; all turns here are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from alpenglow.llm.conversation_trie import conversation_paths, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, size string"


def brute_force(conversations):
    """Nodes as (conv_id, depth, parent, members, children, leaves, saved bytes, digest of ends)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, nodes = defaultdict(int), defaultdict(int), set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
        ends = ",".join(str(c) for c in members[path] if conversations[c] == path)
        nodes.add((members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]),
                   len(children[path]), leaves[path], saved[path], sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("shard_paths", [1, 3, 10_000])
def test_nodes_equal_brute_force(spark, shard_paths):
    draw = random.Random(shard_paths)
    conversations = {c: tuple(("user", draw.choice(["a", "bé", "", "long text"])) for _ in range(draw.randint(1, 6)))
                     for c in range(0, 400)}
    conversations |= {c: conversations[3] for c in range(1000, 2500)}
    conversations[7] = tuple(("user", "a") for _ in range(60))
    rows = [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    draw.shuffle(rows)
    nodes = prefix_tree(conversation_paths(spark.createDataFrame(rows, SCHEMA)), shard_paths)
    found = [tuple(row) for row in nodes.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "a", "x"), (1, 0, "user", None, "x"), (2, 5, "user", "", "x"), (2, None, "", "a", "x"),
            (None, 0, "user", "nobody", "x"), (3, 0, "usera", "", "x"), (4, 0, "user", "a", "x")]
    paths = conversation_paths(spark.createDataFrame(rows, SCHEMA))
    expected = {1: (("", "a"), ("user", "")), 2: (("", "a"), ("user", "")), 3: (("usera", ""),), 4: (("user", "a"),)}
    assert {tuple(row) for row in prefix_tree(paths).collect()} == brute_force(expected)


def test_empty_inputs(spark):
    paths = conversation_paths(spark.createDataFrame([], SCHEMA))
    assert prefix_tree(paths).count() == 0
    only_root = prefix_tree(spark.createDataFrame([(5, [])], paths.schema)).collect()
    assert {tuple(row) for row in only_root} == brute_force({5: ()})
