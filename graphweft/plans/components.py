"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame

from graphweft.plans.frames import aggregate, skew_join
from graphweft.plans.scratch import materialize, materialize_measured

# Pointer jumps per iteration; each moves a node from its representative to that node's representative.
_POINTER_JUMPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each integer node connected to another node by the (a, b) edges.

    A component is identified by one of its nodes. Each iteration contracts every node into the
    neighbour with the lowest hash, shrinking the graph by a constant factor regardless of its diameter.
    """
    mappings = []
    edges, remaining_size = materialize_measured(_normalize_edges(edges))
    while remaining_size or not mappings:
        mapping = materialize(_choose_representatives(edges, salt=len(mappings)))
        mappings.append(mapping)
        contracted_edges = (
            edges.join(mapping.toDF("a", "leader_a"), "a")
            .join(mapping.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )
        edges, remaining_size = materialize_measured(_normalize_edges(contracted_edges))

    # Compose the mappings in reverse, smallest first, so that only the final joins are large.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("leader", "final"), "leader", "left"
        ).selectExpr("node", "coalesce(final, leader) AS leader")
    return components.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, salt: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64(a, {salt}) < xxhash64(b, {salt}), a, b) AS offer",
    )
    parents = aggregate(
        candidates.where("node IS NOT NULL"),
        ["node"],
        f"min_by(offer, xxhash64(offer, {salt})) AS leader",
    )
    representatives = parents
    for _ in range(_POINTER_JUMPS):
        ancestors = skew_join(
            representatives, parents.toDF("leader", "next"), ["leader"]
        )
        representatives = ancestors.selectExpr("node", "next AS leader")
    return representatives
