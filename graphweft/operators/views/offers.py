"""Per-user top-k ranking of recommendation candidates (`offers`).

Every viewed object contributes a page of candidates, so candidates far outnumber views. They are shuffled
by user as packed arrays, and are exploded only in the task that aggregates and ranks them. The partition
count scales with the number of candidates, which bounds the memory per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from graphweft.operators.views.events import USER_OBJECT_KEY, VIEWER_KEY
from graphweft.plans.frames import aggregate, get_shuffle_partitions, union_all
from graphweft.plans.ranking import top_k
from graphweft.plans.scratch import materialize_measured

OFFERS_PER_TASK = 500_000


def pack_candidates(
    df: DataFrame, keys: Sequence[str], *value_exprs: str
) -> tuple[DataFrame, int]:
    """Materialize one small `offers` array of object ids and `value_exprs` per key; also return the maximum size."""
    packed = aggregate(
        df, keys, f"collect_list(struct(object_id, {', '.join(value_exprs)})) AS offers"
    )
    return materialize_measured(packed, "coalesce(max(size(offers)), 0)")


def top_k_unseen(
    candidates: DataFrame,
    audience: DataFrame,
    score: str,
    k: int,
    candidates_per_view: int,
) -> DataFrame:
    """Return the top `k` unseen objects per user and label from the packed `offers` in `candidates`.

    `score` is a SQL aggregate over an object's candidate values. `candidates_per_view` only affects partitioning.
    Skewed users with too many candidates for one task, such as crawlers, are also partitioned by object.
    """
    seen = audience.selectExpr(
        *VIEWER_KEY, "array(struct(object_id)) AS offers", "true AS seen"
    )
    combined = union_all(
        candidates.selectExpr(*VIEWER_KEY, "offers", "false AS seen"), seen, pad=True
    )
    size_estimates = aggregate(
        audience, VIEWER_KEY, f"count(*) * {candidates_per_view + 1} AS n_offers"
    )
    total_expr = "coalesce(sum(n_offers), 0)"
    size_estimates, n_total_rows = materialize_measured(size_estimates, total_expr)
    skewed_users, n_skewed_rows = materialize_measured(
        size_estimates.where(f"n_offers > {OFFERS_PER_TASK}"), total_expr
    )

    def repartition_by_size(
        df: DataFrame, n_rows: int, keys: Sequence[str]
    ) -> DataFrame:
        return df.repartition(
            max(get_shuffle_partitions(df.sparkSession), n_rows // OFFERS_PER_TASK + 1),
            *keys,
        )

    def explode_candidates(df: DataFrame) -> DataFrame:
        return df.selectExpr(*VIEWER_KEY, "seen", "inline(offers)")

    def rank_unseen(df: DataFrame) -> DataFrame:
        unseen = (
            aggregate(df, USER_OBJECT_KEY, f"{score} AS score", "any(seen) AS seen")
            .where("NOT seen")
            .drop("seen")
        )
        return top_k(unseen, VIEWER_KEY, [desc("score"), "object_id"], k)

    if not n_skewed_rows:
        return rank_unseen(
            explode_candidates(repartition_by_size(combined, n_total_rows, VIEWER_KEY))
        )
    return union_all(
        rank_unseen(
            explode_candidates(
                repartition_by_size(
                    combined.join(skewed_users, VIEWER_KEY, "left_anti"),
                    n_total_rows - n_skewed_rows,
                    VIEWER_KEY,
                )
            )
        ),
        rank_unseen(
            repartition_by_size(
                explode_candidates(
                    combined.join(skewed_users, VIEWER_KEY, "left_semi")
                ),
                n_skewed_rows,
                USER_OBJECT_KEY,
            )
        ),
    )
