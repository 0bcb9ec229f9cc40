"""The tree of shared beginnings against one built from whole lists. The chat turns are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from marketlens.llm.prefix_trie import id_list_digests, numbered_messages, prefix_trie

TURN = "conv_id long, turn long, role string, text string, node string"


def chats() -> list[tuple]:
    draw = random.Random(5)
    rows = [(conv, turn, draw.choice(["user", None]), draw.choice(["yes", "no", "", None]), "x")
            for conv in range(60) for turn in range(draw.randint(1, 4))]
    rows += [(conv, turn, "user", f"turn {turn}", None) for conv in (70, 71, 9000) for turn in range(11 + conv % 2)]
    rows += [(80, None, "user", "before the first", None), (80, 1, "user", "same", None), (80, 1, "user", "same", None)]
    return [*rows, (None, 1, "user", "no conversation", None)]


@pytest.mark.parametrize("height", [2, 3, 16])
def test_trie_equals_brute_force(spark, height):
    texts = collections.defaultdict(list)
    for conv, turn, role, text, _ in sorted(chats(), key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            texts[conv].append((role or "", text or ""))
    members = collections.defaultdict(list)
    for conv in sorted(texts):
        for depth in range(len(texts[conv]) + 1):
            members[tuple(texts[conv][:depth])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    wanted = {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node])
              for node, convs in members.items()}
    trie = prefix_trie(numbered_messages(spark.createDataFrame(chats(), TURN)), height)
    found = trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved").collect()
    assert len(found) == len(wanted) and {tuple(row) for row in found} == wanted
    ends = {row.conv_id: row.depth for row in trie.ends.join(trie.nodes.drop("conv_id"), "node").collect()}
    assert ends == {conv: len(turns) for conv, turns in texts.items()}


def test_no_conversations(spark):
    trie = prefix_trie(numbered_messages(spark.createDataFrame([], TURN)))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_digests_of_id_lists_longer_than_a_piece(spark):
    ids = spark.range(0, 20_000, 3).selectExpr("id", "id % 2 AS even").union(spark.range(1).selectExpr("-5L", "7L"))
    found = {row["even"]: row.digest for row in id_list_digests(ids, "even", "id").collect()}
    lists = {k: [i for i in range(0, 20_000, 3) if i % 2 == k] for k in (0, 1)} | {7: [-5]}
    assert found == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in lists.items()}
