"""Traversals over labelled edges. Vertices are keyed by label and id; `edges` is `ViewGraph.edges`."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from graphweft.plans.frames import aggregate, skew_join
from graphweft.plans.pairs import Pairing
from graphweft.plans.scratch import materialize

_ENDPOINT_COLUMNS = ["src_label", "src_id", "dst_label", "dst_id"]


@dataclass(frozen=True)
class Hop:
    """A traversal step over edges with `edge_label`: `out` follows them forward, `in` in reverse."""

    direction: Literal["in", "out"]
    edge_label: str

    def __post_init__(self) -> None:
        if self.direction not in ("in", "out"):
            raise ValueError(f"A hop goes 'in' or 'out', not {self.direction!r}.")

    def orient(self, edges: DataFrame, origin: str, target: str) -> DataFrame:
        """Return this hop's edges with endpoint columns renamed to `<origin>_label`, `<origin>_id`, etc."""
        origin_endpoint, target_endpoint = (
            ("src", "dst") if self.direction == "out" else ("dst", "src")
        )
        column_mapping = {
            f"{endpoint}_{suffix}": f"{alias}_{suffix}"
            for endpoint, alias in (
                (origin_endpoint, origin),
                (target_endpoint, target),
            )
            for suffix in ("label", "id")
        }
        matching_edges = edges.where(col("edge_label") == self.edge_label)
        return matching_edges.drop("src", "dst", "edge_label").withColumnsRenamed(
            column_mapping
        )


def incident_edges(
    walks: DataFrame, edges: DataFrame, hop: Hop, origin: str, target: str
) -> DataFrame:
    """Extend walks by one hop from vertex alias `origin` to a new alias `target`, adding edge properties.

    A vertex alias refers to the columns `<alias>_label` and `<alias>_id`. Columns of earlier vertices
    are preserved, and each walk produces one row per matching edge.
    """
    return walks.join(
        hop.orient(edges, origin, target), [f"{origin}_label", f"{origin}_id"]
    )


def neighbors(
    walks: DataFrame,
    edges: DataFrame,
    hop: Hop,
    origin: str,
    target: str,
    where: Column | None = None,
) -> DataFrame:
    """Like `incident_edges`, but filter edges by `where` and omit their properties."""
    filtered_edges = edges if where is None else edges.where(where)
    return incident_edges(
        walks,
        filtered_edges.select("edge_label", *_ENDPOINT_COLUMNS),
        hop,
        origin,
        target,
    )


def two_hop_counts(edges: DataFrame, first_hop: Hop, second_hop: Hop) -> DataFrame:
    """Count two-hop paths per start vertex and end vertex label, without enumerating them.

    Returns start_label, start_id, end_label, `n_paths`, and the distinct counts of intermediate
    vertices (`n_via`) and end vertices (`n_ends`).
    """
    hop_edges = edges.where(
        col("edge_label").isin(first_hop.edge_label, second_hop.edge_label)
    )
    edge_counts = materialize(
        aggregate(hop_edges, ["edge_label", *_ENDPOINT_COLUMNS], "count(*) AS n_edges")
    )
    first_edges = first_hop.orient(edge_counts, "start", "via")
    second_edges = second_hop.orient(edge_counts, "via", "end")
    # Put the id first in each key: Spark sorts fastest when the leading column differs.
    start_key, via_key, end_key = (
        [f"{alias}_id", f"{alias}_label"] for alias in ("start", "via", "end")
    )

    via_degrees = aggregate(
        second_edges, [*via_key, "end_label"], "sum(n_edges) AS n_onward"
    )
    path_counts = aggregate(
        skew_join(first_edges, via_degrees, via_key),
        [*start_key, "end_label"],
        "sum(n_edges * n_onward) AS n_paths",
        "count(*) AS n_via",
    )
    pairing = Pairing(
        first_edges.drop("n_edges"), second_edges.drop("n_edges"), via_key
    )
    end_counts = pairing.count_partners(start_key, end_key, by=["end_label"])
    return path_counts.join(end_counts, [*start_key, "end_label"]).selectExpr(
        "start_label",
        "start_id",
        "end_label",
        "n_paths",
        "n_via",
        "n_partners AS n_ends",
    )
