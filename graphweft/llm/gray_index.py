"""A hierarchical index that finds all 64-bit codes within a small Hamming distance of each other.

See Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce" (EDBT 2015). Codes are sorted by Gray rank, so neighbours share many bits. Each node stores
the masked bit pattern common to all codes below it, and a subtree is pruned once the accumulated
bit differences exceed the maximum distance.

Spark traverses the upper levels with joins, down to pairs of equal-sized shards, so a dense cluster
of codes cannot skew a task. Each task then traverses the levels within a shard.

Sorting only aligns the leading bits, and allowing the full distance on those would prune little.
However, one half of any matching pair contains at most half of its differing bits. The index therefore
builds two trees, each with a different half of the code as its prefix and half the distance allowed there.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from graphweft.plans.frames import aggregate, spread
from graphweft.plans.ranking import rank_all
from graphweft.plans.scratch import materialize_measured

_FAN_OUT = 8
_HALF_BITS = 32
# Shard size scales with the square root of the code count, which limits the candidate pairs per shard.
_MIN_SHARD, _MAX_SHARD = 1 << 15, 1 << 21
_FRONTIER_CHUNK_SIZE = 1 << 13
_SHARED_BITS_AGGS = ("bit_and(in_all) AS in_all", "bit_or(in_any) AS in_any")


def find_near_duplicate_edges(
    codes: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return (a, b) edges with the same connected components as all `code` pairs within `max_distance`.

    Codes must be distinct. Each task returns a spanning forest of its matches instead of all pairs.
    """
    n_codes = codes.count()
    shard_size = shard_size or min(
        max(16 * math.isqrt(n_codes), _MIN_SHARD), _MAX_SHARD
    )
    ranked = rank_all(_with_gray_rank(codes), ["tree"], ["gray"]).selectExpr(
        "*", f"(rank - 1) DIV {shard_size} AS node", "code AS in_all", "code AS in_any"
    )
    members_agg = "sort_array(collect_list(struct(gray, code))).code AS members"
    shards, max_node_id = materialize_measured(
        aggregate(ranked, ["tree", "node"], members_agg, *_SHARED_BITS_AGGS),
        "max(node)",
    )

    pairs = _find_candidate_node_pairs(
        shards.drop("members"), max_node_id or 0, max_distance
    )
    probe_condition = _is_within_distance(
        "(code ^ b_all) & ~(b_all ^ b_any)", max_distance
    )
    probes = pairs.join(
        shards.selectExpr("tree", "node AS a", "members"), ["tree", "a"]
    ).selectExpr("tree", "b", f"filter(members, code -> {probe_condition}) AS probes")
    search_inputs = spread(probes, "tree", "b").join(
        shards.selectExpr("tree", "node AS b", "members"), ["tree", "b"]
    )
    edges = search_inputs.mapInArrow(
        partial(_search_shards, max_distance), "tree INT, a BIGINT, b BIGINT"
    )
    return edges.selectExpr(
        *(f"if(tree = 0, {side}, {_swap_halves(side)}) AS {side}" for side in "ab")
    )


def _swap_halves(code: str) -> str:
    return f"shiftleft({code}, {_HALF_BITS}) | shiftrightunsigned({code}, {_HALF_BITS})"


def _with_gray_rank(codes: DataFrame) -> DataFrame:
    """Return one row per code and tree with its Gray rank. The sequence is cyclic, so signed ordering is safe."""
    ranked = codes.selectExpr(
        f"posexplode(array(code, {_swap_halves('code')})) AS (tree, code)"
    )
    ranked = ranked.withColumn("gray", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray", expr(f"gray ^ shiftrightunsigned(gray, {shift})")
        )
    return ranked


def _is_within_distance(diff_bits: str, max_distance: int) -> str:
    prefix_distance = f"bit_count(shiftrightunsigned({diff_bits}, {_HALF_BITS}))"
    return f"bit_count({diff_bits}) <= {max_distance} AND 2 * {prefix_distance} + tree <= {max_distance}"


def _find_candidate_node_pairs(
    nodes: DataFrame, max_node_id: int, max_distance: int
) -> DataFrame:
    """Return the node pairs a <= b of one tree level whose shared bits are within `max_distance`."""
    if max_node_id == 0:
        return nodes.selectExpr(
            "tree", "node AS a", "node AS b", "in_all AS b_all", "in_any AS b_any"
        )
    children = nodes.selectExpr(
        "tree", f"node DIV {_FAN_OUT} AS parent", "node", "in_all", "in_any"
    )
    parents = aggregate(
        children, ["tree", "parent"], *_SHARED_BITS_AGGS
    ).withColumnRenamed("parent", "node")
    parent_pairs = _find_candidate_node_pairs(
        parents, max_node_id // _FAN_OUT, max_distance
    )
    pairs = parent_pairs.selectExpr("tree", "a AS a_parent", "b AS b_parent")
    for side in "ab":
        renamed = children.toDF(
            "tree", f"{side}_parent", side, f"{side}_all", f"{side}_any"
        )
        pairs = pairs.join(renamed, ["tree", f"{side}_parent"])
    diff_bits = "(a_all ^ b_all) & ~(a_all ^ a_any) & ~(b_all ^ b_any)"
    return pairs.where(f"a <= b AND {_is_within_distance(diff_bits, max_distance)}")


class GrayTree:
    """A search tree over Gray-ordered codes. Each node's mask covers only the shared bits its parent lacks."""

    def __init__(self, codes: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        and_bits = or_bits = codes
        while len(and_bits) > 1 or not self.levels:
            n_nodes, padding = len(and_bits), (0, -len(and_bits) % _FAN_OUT)
            child_and, child_or = (
                np.pad(bits, padding, "edge").reshape(-1, _FAN_OUT)
                for bits in (and_bits, or_bits)
            )
            and_bits, or_bits = np.bitwise_and.reduce(
                child_and, axis=1
            ), np.bitwise_or.reduce(child_or, axis=1)
            masks = ~(child_and ^ child_or)
            if len(and_bits) > 1:
                masks &= (and_bits ^ or_bits)[:, None]
            self.levels.insert(0, (masks, child_and & masks, n_nodes))

    def search(
        self, probes: np.ndarray, max_distance: int, max_prefix_distance: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search depth first and yield matching (probe, code) indices in chunks of bounded size."""
        stack = [
            (
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
                np.zeros_like(probes),
            )
        ]
        while stack:
            depth, probe_idx, node_idx, path_diff = stack.pop()
            if depth == len(self.levels):
                yield probe_idx, node_idx
                continue
            if len(probe_idx) > _FRONTIER_CHUNK_SIZE:
                stack.append(
                    (
                        depth,
                        probe_idx[_FRONTIER_CHUNK_SIZE:],
                        node_idx[_FRONTIER_CHUNK_SIZE:],
                        path_diff[_FRONTIER_CHUNK_SIZE:],
                    )
                )
                probe_idx = probe_idx[:_FRONTIER_CHUNK_SIZE]
                node_idx = node_idx[:_FRONTIER_CHUNK_SIZE]
                path_diff = path_diff[:_FRONTIER_CHUNK_SIZE]
            masks, patterns, n_nodes = self.levels[depth]
            level_diff = (
                probes[probe_idx, None] ^ patterns.take(node_idx, axis=0)
            ) & masks.take(node_idx, axis=0)
            diff_bits = (path_diff[:, None] | level_diff).ravel()
            candidates = np.flatnonzero(
                np.bitwise_count(diff_bits >> _HALF_BITS) <= max_prefix_distance
            )
            row_idx = candidates // _FAN_OUT
            diff_bits = diff_bits[candidates]
            child_idx = candidates + (node_idx[row_idx] - row_idx) * _FAN_OUT
            is_match = (child_idx < n_nodes) & (
                np.bitwise_count(diff_bits) <= max_distance
            )
            if is_match.any():
                stack.append(
                    (
                        depth + 1,
                        probe_idx[row_idx[is_match]],
                        child_idx[is_match],
                        diff_bits[is_match],
                    )
                )


def _search_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, *arrays in zip(
            batch["tree"].to_pylist(), batch["probes"], batch["members"]
        ):
            probes, members = (
                array.values.to_numpy().view(np.uint64) for array in arrays
            )
            codes, code_idx = np.unique(
                np.concatenate([probes, members]).view(np.int64), return_inverse=True
            )
            parents = np.arange(len(codes))
            for probe_idx, member_idx in GrayTree(members).search(
                probes, max_distance, (max_distance - tree) // 2
            ):
                _union_components(
                    parents, code_idx[probe_idx], code_idx[len(probes) + member_idx]
                )
            non_roots = np.flatnonzero(parents != np.arange(len(codes)))
            edges = {"a": codes[non_roots], "b": codes[_find_roots(parents, non_roots)]}
            yield pa.record_batch(
                {"tree": np.full(len(non_roots), tree, np.int32)} | edges
            )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the roots of `nodes` in a union-find forest, applying path halving in place."""
    while not np.array_equal(node_parents := parents[nodes], nodes):
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
