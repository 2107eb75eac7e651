"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate grouping."""

import random
from collections import defaultdict

import numpy as np
import pytest

from graphweft.llm import queries, simhash
from graphweft.llm.gray_index import GrayTree, find_near_duplicate_edges
from tests.llm import brute_force
from tests.support import assert_rows, rows, table


def clustered_codes(seed, n_codes):
    """Generate 64-bit codes that are either random or differ from an earlier code by up to six bits."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, 2**63]
    while len(codes) < n_codes:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        codes.append(
            rng.getrandbits(64) if rng.random() < 0.3 else rng.choice(codes) ^ flip_mask
        )
    return sorted(set(codes))


@pytest.fixture(scope="module")
def groups(documents):
    """Return the expected near-duplicate groups as lists of (doc_id, fingerprint) pairs."""
    fingerprints = [
        (doc["doc_id"], brute_force.compute_simhash(doc["text"])) for doc in documents
    ]
    roots = brute_force.hamming_components((code for _, code in fingerprints), 4)
    members = defaultdict(list)
    for doc_id, code in fingerprints:
        members[roots[code]].append((doc_id, code))
    return list(members.values())


def smallest_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_query_matches_brute_force(spark, corpus_dir, groups):
    assert any(len({code for _, code in group}) > 1 for group in groups)
    expected = [
        (doc_id, f"{code:016x}", smallest_id(group))
        for group in groups
        for doc_id, code in group
    ]
    assert_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_deduplication_keeps_one_row_per_group(cluttered, groups):
    docs = cluttered("documents")
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "code"),
        [(smallest_id(group), "code") for group in groups],
    )


@pytest.mark.parametrize(
    "max_distance, shard_size", [(0, 100), (3, 200), (4, 20), (4, None), (5, 300)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, shard_size
):
    codes = [code - 2**63 for code in clustered_codes(max_distance, 1500)]
    edges = rows(
        find_near_duplicate_edges(
            table(spark, "code BIGINT", zip(codes)), max_distance, shard_size
        )
    )
    assert brute_force.components(codes, edges) == brute_force.hamming_components(
        codes, max_distance
    )


def test_dense_cluster_is_connected_with_linear_edge_count(spark):
    edges = rows(find_near_duplicate_edges(spark.range(4096).toDF("code"), 4))
    assert len(edges) < 2 * 4096
    assert set(brute_force.components(range(4096), edges).values()) == {0}


@pytest.mark.parametrize("n_codes", [1, 8, 9, 700])
def test_gray_tree_search_matches_brute_force(n_codes):
    probes = np.array(clustered_codes(0, 900), np.uint64)
    codes = probes[:n_codes]
    actual = sorted(
        pair for batch in GrayTree(codes).search(probes, 4, 4) for pair in zip(*batch)
    )
    assert actual == list(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ codes) <= 4))
    )
