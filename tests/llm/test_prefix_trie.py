"""The trie against all prefixes of random conversations, made up for the test, over several ranges."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from eventide.llm.prefix_trie import conversation_keys, ending_ids, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, Key string"


@pytest.fixture
def uncoalesced(spark):
    """Small shuffles keep all their partitions, so the trie is built from several trees."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def random_conversations(kinds: int, number: int, longest: int, seed: int) -> dict[int, list[str]]:
    draw = random.Random(seed)
    return {conv: [f"{'x' * (turn % 3)}{turn}" for turn in (draw.randrange(kinds) for _ in range(draw.randint(1, longest)))]
            for conv in range(number)}


@pytest.mark.parametrize("kinds, number, longest", [(2, 400, 9), (400, 900, 2), (1, 60, 40)])
def test_nodes_match_all_prefixes(spark, uncoalesced, kinds, number, longest):
    texts = random_conversations(kinds, number, longest, seed=kinds)
    rows = [(conv, turn, "user", text, 0, "") for conv, said in texts.items() for turn, text in enumerate(said)]
    prefixes = {}
    for conv, said in texts.items():
        for depth in range(len(said) + 1):
            prefixes.setdefault(tuple(said[:depth]), []).append(conv)
    below = lambda node: [other for other in prefixes if other[:len(node)] == node]
    parents = Counter(node[:-1] for node in prefixes if node)
    expected = {}
    for node, members in prefixes.items():
        subtree = below(node)
        expected[members[0], len(node)] = (
            prefixes[node[:-1]][0] if node else None, len(members), parents[node],
            sum(other not in parents for other in subtree), sum((len(prefixes[other]) - 1) * len(other[-1]) for other in subtree if other))
    found = prefix_trie(conversation_keys(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len(expected)
    assert {(row.conv_id, row.depth): (row.parent_conv_id, row.n_convs, row.n_children, row.n_leaves, row.saved)
            for row in found} == expected


def test_digest_of_equal_conversations_spans_blocks(spark):
    rows = spark.range(0, 9000, 2).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'hello' AS text")
    found = ending_ids(conversation_keys(rows)).collect()
    assert [tuple(row) for row in found] == [(0, hashlib.sha256(",".join(map(str, range(0, 9000, 2))).encode()).hexdigest())]


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0, ""), (1, 0, "user", "", 0, ""), (1, 0, "user", "", 0, ""), (None, 0, "user", "lost", 0, ""),
            (2, 5, "", "", 0, ""), (2, 7, "user", "z" * 100_000, 0, "")]
    others = spark.createDataFrame([(7,), (1,)], "conv_id long")
    keys = conversation_keys(spark.createDataFrame(rows, SCHEMA), conversations=others)
    found = {(row.conv_id, row.depth): (row.n_convs, row.end_id, row.saved) for row in prefix_trie(keys).collect()}
    # A null turn comes first; null role and text equal empty ones; repeated rows are turns of their own.
    assert found == {(1, 0): (3, 7, 0), (1, 1): (2, None, 0), (1, 2): (1, None, 0), (1, 3): (1, 1, 0), (2, 2): (1, 2, 0)}
    empty = conversation_keys(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(empty).collect() == [] and ending_ids(empty).collect() == []
