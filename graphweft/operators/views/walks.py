"""Multi-hop graph algorithms: connected components and random walks with restart."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from graphweft.operators.views.events import OBJECT_KEY, VIEWER_KEY
from graphweft.plans.components import connected_components
from graphweft.plans.frames import aggregate, skew_join, run_concurrently, union_all
from graphweft.plans.scratch import materialize

# Each plan shuffles the adjacency lists once per direction, but longer plans take more time to optimize.
_STEPS_PER_PLAN = 2
# Nodes with a higher degree are split into multiple adjacency lists of about this length.
_LIST_LENGTH = 4096


def object_components(audience: DataFrame) -> DataFrame:
    """Return each object with the `component_id`, `n_users` and `n_objects` of its connected component.

    The component id is its minimum user id. Each object is first contracted into its viewer with
    the lowest id, which leaves a user-only graph.
    """
    representatives = materialize(
        aggregate(audience, OBJECT_KEY, "min(user_id) AS node")
    )
    components = connected_components(
        audience.join(representatives, OBJECT_KEY).selectExpr(
            "user_id AS a", "node AS b"
        )
    )
    users = audience.selectExpr("user_id AS node").distinct()
    members = materialize(
        union_all(representatives, users, pad=True)
        .join(components, "node", "left")
        .selectExpr(*OBJECT_KEY, "node", "coalesce(component, node) AS component")
    )
    component_sizes = aggregate(
        members,
        ["component"],
        "min(node) AS component_id",
        "count_if(object_id IS NULL) AS n_users",
        "count(object_id) AS n_objects",
    )
    objects = members.where("object_id IS NOT NULL").select(
        "component", "object_label", "object_id"
    )
    return skew_join(objects, component_sizes, ["component"]).drop("component")


def random_walk_scores(
    audience: DataFrame,
    hidden: DataFrame,
    seed_ids: Mapping[str, int] | None = None,
    steps: int = 10,
    restart: float = 0.15,
) -> DataFrame:
    """Score visible objects using a random walk with restart; each step is object -> viewer -> object.

    Each label has one seed, taken from `seed_ids` and defaulting to its most viewed object. An
    object's `score` is the probability that the walk is at that object after `steps` steps.
    """
    if steps < 1:
        raise ValueError("A walk takes at least one step.")
    viewers_by_object, objects_by_viewer = run_concurrently(
        audience.sparkSession,
        lambda: _AdjacencyLists(audience, OBJECT_KEY, "user_id"),
        lambda: _AdjacencyLists(audience, VIEWER_KEY, "object_id"),
    )
    seeds = aggregate(
        viewers_by_object.lists,
        ["object_label"],
        "min_by(object_id, struct(-degree, object_id)) AS seed_id",
    )
    for label, seed_id in (seed_ids or {}).items():
        seed_override = when(col("object_label") == label, seed_id).otherwise(
            col("seed_id")
        )
        seeds = seeds.withColumn("seed_id", seed_override)
    seeds = materialize(seeds)

    object_scores = seed_scores = seeds.selectExpr(
        "seed_id AS object_id", "object_label", "1D AS score"
    )
    score_expr = f"{1 - restart}D * coalesce(sum(share), 0) + {restart}D * coalesce(sum(score), 0) AS score"
    for step in range(1, steps + 1):
        user_scores = aggregate(
            viewers_by_object.shares(object_scores), VIEWER_KEY, "sum(share) AS score"
        )
        object_scores = aggregate(
            union_all(objects_by_viewer.shares(user_scores), seed_scores, pad=True),
            OBJECT_KEY,
            score_expr,
        )
        if step % _STEPS_PER_PLAN == 0 and step < steps:
            object_scores = materialize(object_scores)
    visible_scores = object_scores.where("score > 0").join(
        hidden, OBJECT_KEY, "left_anti"
    )
    non_seed_scores = skew_join(visible_scores, seeds, ["object_label"]).where(
        "object_id != seed_id"
    )
    return non_seed_scores.select("object_label", "object_id", "seed_id", "score")


class _AdjacencyLists:
    """Bounded-length adjacency lists, so that each step joins nodes rather than individual edges."""

    def __init__(
        self, audience: DataFrame, node_key: Sequence[str], neighbour_column: str
    ):
        self._node = list(node_key)
        self._neighbour = neighbour_column
        self._hubs = materialize(
            aggregate(audience, node_key, "count(*) AS degree").where(
                f"degree > {_LIST_LENGTH}"
            )
        )
        self._n_lists = f"coalesce(ceil(degree / {_LIST_LENGTH}), 1)"
        salted_edges = skew_join(audience, self._hubs, node_key, "left").selectExpr(
            "*", f"pmod(xxhash64({neighbour_column}), {self._n_lists}) AS list_no"
        )
        lists = aggregate(
            salted_edges,
            [*node_key, "list_no", "degree"],
            f"collect_list({neighbour_column}) AS neighbours",
        )
        self.lists = materialize(
            lists.withColumn("degree", expr("coalesce(degree, size(neighbours))"))
        )

    def shares(self, scores: DataFrame) -> DataFrame:
        """Split each node's `score` into an equal `share` per neighbour; hubs are salted across tasks."""
        replicated_scores = scores.join(self._hubs, self._node, "left").selectExpr(
            *self._node,
            "score",
            f"explode(sequence(0L, {self._n_lists} - 1)) AS list_no",
        )
        contributions = replicated_scores.join(
            self.lists, [*self._node, "list_no"]
        ).selectExpr("*", "score / degree AS share")
        return contributions.selectExpr(
            f"explode(neighbours) AS {self._neighbour}", "object_label", "share"
        )
