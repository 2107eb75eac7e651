"""Shortest paths over edge tables, in a number of iterations logarithmic in the graph depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from graphweft.plans.frames import (
    aggregate,
    is_broadcastable,
    find_missing_rows,
    create_names_table,
    union_all,
    with_match_flag,
)
from graphweft.plans.scratch import AppendOnlyTable, materialize, materialize_measured

# Factor by which the maximum path length grows per iteration. In branching graphs, every extra jump
# multiplies the rows that the iteration has to deduplicate, so only chains use a large stride.
BRANCHING_STRIDE = 3
CHAIN_STRIDE = 6


def shortest_paths(
    edges: DataFrame,
    sources: DataFrame | None = None,
    scope: Sequence[str] = (),
    chains: bool = False,
) -> DataFrame:
    """Return (*scope, src, dst, distance) for all pairs linked by one or more (src, dst) edges.

    A node reaches itself only on a cycle. `sources`, a table of `src`, limits where paths start;
    other nodes then keep only their longest jumps, so the full transitive closure is never built.
    Paths are computed separately per value of the `scope` columns. Set `chains` if every node has
    at most one outgoing edge.
    """
    stride = CHAIN_STRIDE if chains else BRANCHING_STRIDE
    # Filtering nulls up front gives all consumers of the distinct edges the same plan, so they reuse one shuffle.
    key_cols = [*scope, "src", "dst"]
    non_null_edges = edges.select(*key_cols).where(
        " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    )
    paths = non_null_edges.distinct().selectExpr("*", "1 AS distance")
    if sources is None:
        paths = paths.selectExpr("*", "true AS wanted")
    else:
        paths = with_match_flag(paths, sources, ["src"], "wanted")

    jump_length = max_distance = 1
    max_distance_expr = "coalesce(max(if(wanted, distance, 0)), 0)"
    while max_distance == jump_length:
        is_large = jump_length > 1 and not is_broadcastable(paths)
        jumps = paths.where(f"distance = {jump_length}").selectExpr(
            *scope, "src AS dst", "dst AS beyond"
        )
        active_paths = paths
        if is_large:
            # Any longer shortest path begins with a jump, so source nodes without one have converged.
            jumps = materialize(jumps)
            active_paths = materialize(
                paths.join(
                    jumps.selectExpr(*scope, "dst AS src"), [*scope, "src"], "left_semi"
                )
            )
        extended_paths = _extend(active_paths, jumps, scope, jump_length, stride)
        jump_length *= stride
        candidates = (
            extended_paths if is_large else union_all(paths, extended_paths)
        ).where(f"wanted OR distance = {jump_length}")
        shortest = aggregate(
            candidates, [*key_cols, "wanted"], "min(distance) AS distance"
        )
        if is_large:
            # Existing paths are shorter than all new ones, so they don't need to be rewritten.
            existing_paths = active_paths.where("wanted")
            new_paths, max_distance = materialize_measured(
                find_missing_rows(existing_paths, materialize(shortest), key_cols),
                max_distance_expr,
            )
            paths = union_all(paths.where("wanted"), new_paths)
        else:
            paths, max_distance = materialize_measured(shortest, max_distance_expr)
    return paths.where("wanted").drop("wanted")


def find_reachable_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the distinct nodes reachable from `sources` through zero or more (src, dst) edges.

    `sources` and the result both have a single string column, `node`.
    """
    # Add a virtual root with an edge to every source. Prefixing the real names prevents a collision with it.
    rooted_edges = union_all(
        edges.selectExpr("concat('+', src) AS src", "concat('+', dst) AS dst"),
        sources.selectExpr("'' AS src", "concat('+', node) AS dst"),
    )
    root = create_names_table(edges.sparkSession, "src", "")
    return shortest_paths(rooted_edges, root).selectExpr("substr(dst, 2) AS node")


def propagate_from_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Like `find_reachable_nodes`, but for any node type, and propagating the other columns of `sources`.

    This breadth-first search follows only the outgoing edges of visited nodes, but needs one iteration per
    level. It suits searches that stay in a small or shallow part of a large graph.
    """
    visited = AppendOnlyTable(sources.distinct())
    frontier = visited.rows
    out_edges = edges.selectExpr("src AS node", "dst")
    while frontier is not None:
        neighbours = (
            frontier.join(out_edges, "node")
            .drop("node")
            .withColumnRenamed("dst", "node")
        )
        frontier = visited.add(
            neighbours.distinct().join(visited.rows, sources.columns, "left_anti")
        )
    return visited.rows


def _extend(
    paths: DataFrame,
    jumps: DataFrame,
    scope: Sequence[str],
    jump_length: int,
    stride: int,
) -> DataFrame:
    """Return the paths extended by 1 to `stride - 1` jumps; paths with no next jump drop out of later joins."""
    extensions = [paths]
    for _ in range(stride - 1):
        joined = extensions[-1].join(jumps, [*scope, "dst"])
        extensions.append(
            joined.selectExpr(
                *scope,
                "src",
                "beyond AS dst",
                f"distance + {jump_length} AS distance",
                "wanted",
            )
        )
    return union_all(*extensions[1:])
