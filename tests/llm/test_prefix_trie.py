"""Tests for the radix tree and the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from graphweft.llm.prefix_trie import build_prefix_trie
from graphweft.llm.radix_tree import RadixTree
from tests.llm import brute_force
from tests.llm.corpus import TURNS_SCHEMA
from tests.support import assert_rows, rows, settings, table


def test_node_layout_grows_with_child_count():
    tree, layout_capacities = RadixTree(), {}
    for n_children, byte in enumerate(random.Random(1).sample(range(256), 256), 1):
        tree.insert(bytes([byte, 1, 2]), byte)
        tree.insert(bytes([byte, 1, 3]), byte)
        layout_capacities[type(tree.root.children).__name__] = n_children
        assert len(tree.root.children.nodes()) == n_children
    assert layout_capacities == {
        "Layout4": 4,
        "Layout16": 16,
        "Layout48": 48,
        "Layout256": 256,
    }


def test_traversal_is_sorted_and_paths_are_compressed():
    rng, tree = random.Random(2), RadixTree()
    keys = [
        b"start" * rng.randrange(3) + rng.randbytes(rng.randrange(4))
        for _ in range(9000)
    ]
    for key in keys:
        tree.insert(key, key)
    nodes = [node for _, node in tree.top_down()]
    assert [key for node in nodes for key in node.values] == sorted(keys)
    assert all(node.values or len(node.children.nodes()) > 1 for node in nodes[1:])


def test_edge_case_rows_match_brute_force(cluttered):
    turns_df = cluttered("conversations")
    conversations = defaultdict(list)
    for conv_id, _, role, text, *_ in rows(
        turns_df.where("conv_id IS NOT NULL").orderBy("turn")
    ):
        conversations[conv_id].append((role or "", text or ""))
    assert_rows(
        build_prefix_trie(turns_df).toArrow().select(range(8)),
        brute_force.trie_nodes(conversations),
    )


@pytest.mark.parametrize("slice_size", [1, 7, 10_000])
def test_hot_prefixes_are_merged_across_slices_and_tasks(spark, slice_size):
    rng = random.Random(3)
    messages = [("user", "hello"), ("user", "how are you"), ("assistant", "hello")]
    conversations = {
        n: messages if n % 3 == 0 else rng.choices(messages, k=rng.randrange(7))
        for n in range(-20, 900)
    }
    data = [
        (n, pos, *turn)
        for n, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        nodes = build_prefix_trie(
            table(spark, TURNS_SCHEMA, data),
            spark.range(-20, 900).toDF("conv_id"),
            slice_size,
        ).toArrow()
    assert_rows(nodes.select(range(8)), brute_force.trie_nodes(conversations))
    depths = dict(rows(nodes.select(["node_id", "depth"])))
    assert len(depths) == len(nodes)
    assert all(
        depths.get(parent, -1) == depth - 1
        for parent, depth in rows(nodes.select(["parent_id", "depth"]))
    )


def test_tied_turns_sort_deterministically_and_empty_input_returns_no_nodes(spark):
    tied_turns = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert_rows(
        build_prefix_trie(table(spark, TURNS_SCHEMA, tied_turns)).select(
            "depth", "n_convs"
        ),
        [(0, 2), (1, 2), (2, 2)],
    )
    assert not rows(build_prefix_trie(table(spark, TURNS_SCHEMA, [])))
