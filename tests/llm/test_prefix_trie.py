"""The tree of shared beginnings against a recursive count, on made-up conversations."""

import random

import pytest

from civicprep.llm import list_rank, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def counted(conversations):
    """Per depth and smallest member: parent, members, children, leaves and bytes saved."""
    members = {}
    for conv, turns in conversations.items():
        for n in range(len(turns) + 1):
            members.setdefault(tuple(turns[:n]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        leaves, saved = 0 if node in children else 1, (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children.get(node, []):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    name = lambda node: min(members[node])
    return {
        (len(node), name(node)): (name(node[:-1]) if node else None, len(members[node]), len(children.get(node, [])), *below(node))
        for node in members
    }


@pytest.mark.parametrize("few", [5, list_rank.FEW])
def test_tree_equals_a_recursive_count(spark, few):
    r = random.Random(3)
    # made up: few different turns, so that many conversations share beginnings; some are copies
    conversations = {c: [(r.choice(["user", ""]), r.choice(["a", "é", ""])) for _ in range(r.choice([0, 1, 3, 6]))] for c in range(60)}
    conversations[70] = conversations[2] * 9
    rows = [(c, i if i else None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie.build(spark.createDataFrame([*rows, (None, 1, "user", "a", "x")], SCHEMA), ids, few=few)
    got = {(n.depth, n.conv): (n.parent_conv, n.n_convs, n.n_children, n.n_leaves, n.saved_bytes) for n in nodes.collect()}
    assert got == counted(conversations)
    assert {e.conv: e.depth for e in ends.collect()} == {c: len(turns) for c, turns in conversations.items()}


def test_positions_of_shuffled_lists(spark):
    ids = list(range(500))
    random.Random(1).shuffle(ids)
    links = [(a, b) for a, b in zip(ids, ids[1:])] + [(ids[-1], None), (900, 901), (901, None)]
    found = {row.id: row.position for row in list_rank.positions(spark.createDataFrame(links, "id long, next long"), few=20).collect()}
    assert found == {x: i for i, x in enumerate(ids)} | {900: 0, 901: 1}


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie.build(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == ends.collect() == []
