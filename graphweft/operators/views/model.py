"""A personalised recommender trained on past views.

Implements the item-based top-N model of Deshpande and Karypis (ACM TOIS 2004). Each object keeps its
nearest neighbours, weighted by the smoothed conditional probability that its viewers also view them.
Popularity serves as a weak prior and as the fallback for users with too few neighbour candidates.
"""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from graphweft.operators.views.charts import DEFAULT_PAGE_SIZE
from graphweft.operators.views.events import USER_OBJECT_KEY, OBJECT_KEY, VIEWER_KEY
from graphweft.operators.views.offers import top_k_unseen, pack_candidates
from graphweft.operators.views.recommend import SEED_KEY, recommend_all
from graphweft.plans.frames import (
    aggregate,
    skew_join,
    run_concurrently,
    union_all,
    with_group_total,
)
from graphweft.plans.ranking import rank_all
from graphweft.plans.scratch import materialize
from graphweft.sources.stored import StoredTable


@dataclass(frozen=True)
class NeighbourModel:
    """The learned item-to-item weights, and the popularity of all recommendable objects."""

    neighbours: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(
        cls,
        audience: DataFrame,
        hidden: DataFrame,
        n_neighbours: int = 20,
        smoothing: int = 10,
    ) -> "NeighbourModel":
        """Fit the model on the user-object pairs in `audience`; `smoothing` is added to each object's viewer count."""
        viewer_counts = materialize(
            aggregate(audience, OBJECT_KEY, "count(*) AS n_viewers")
        )
        visible_counts = with_group_total(
            viewer_counts.join(hidden, OBJECT_KEY, "left_anti"),
            ["object_label"],
            "sum(n_viewers) AS n_links",
        )
        neighbours, popularity_ranks = run_concurrently(
            audience.sparkSession,
            lambda: recommend_all(audience, hidden, n_neighbours),
            lambda: rank_all(
                visible_counts, ["object_label"], [desc("n_viewers"), "object_id"]
            ),
        )
        return cls(
            neighbours.join(
                viewer_counts.toDF(*SEED_KEY, "n_viewers"), SEED_KEY
            ).selectExpr(
                *SEED_KEY, "object_id", f"score / (n_viewers + {smoothing}) AS weight"
            ),
            popularity_ranks.selectExpr(
                *OBJECT_KEY, "rank", "n_viewers / n_links AS prior"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourModel":
        """Load the model most recently saved at `path`."""
        return cls(
            *(StoredTable.load(spark, f"{path}/{field.name}") for field in fields(cls))
        )

    def save(self, path: str) -> None:
        """Save the model to `path`, superseding any previous version."""
        run_concurrently(
            self.neighbours.sparkSession,
            lambda: StoredTable.save(self.neighbours, f"{path}/neighbours"),
            lambda: StoredTable.save(self.popularity, f"{path}/popularity"),
        )

    def recommend(self, audience: DataFrame, k: int = DEFAULT_PAGE_SIZE) -> DataFrame:
        """Recommend `k` unseen objects to each user, or all of them if there are fewer."""
        # Decimal sums are order-independent, so tie-breaking is deterministic across runs.
        weight_expr = "CAST(weight AS DECIMAL(8, 7)) AS weight"
        packed_neighbours, n_neighbours = pack_candidates(
            skew_join(self.neighbours, self.popularity, OBJECT_KEY),
            SEED_KEY,
            "prior",
            weight_expr,
        )
        neighbour_candidates = skew_join(
            audience.selectExpr(*VIEWER_KEY, "object_id AS seed_id"),
            packed_neighbours,
            SEED_KEY,
        )
        candidates = union_all(
            neighbour_candidates, self._popular_offers(audience, k), pad=True
        )
        return top_k_unseen(
            candidates,
            audience,
            "DOUBLE(coalesce(sum(weight), 0)) + max(prior)",
            k,
            n_neighbours + k,
        )

    def most_popular(
        self, audience: DataFrame, k: int = DEFAULT_PAGE_SIZE
    ) -> DataFrame:
        """Return the popularity baseline: the `k` most viewed objects that each user hasn't seen."""
        return top_k_unseen(
            self._popular_offers(audience, k), audience, "max(prior)", k, k
        )

    def _popular_offers(self, audience: DataFrame, k: int) -> DataFrame:
        """Return popular candidates per user as packed `offers`, guaranteed to include the top `k` unseen objects.

        Each of those is within `k` ranks after either the start of the ranking or an object the user viewed.
        """
        user_counts = aggregate(audience, VIEWER_KEY, "count(*) AS n_viewed")
        viewed_ranks = skew_join(
            audience.join(self.popularity, OBJECT_KEY), user_counts, VIEWER_KEY
        )
        anchor_ranks = materialize(
            union_all(
                user_counts.selectExpr(*VIEWER_KEY, "0L AS rank"),
                viewed_ranks.where(f"rank < n_viewed + {k}").select(
                    *VIEWER_KEY, "rank"
                ),
            )
        )
        rank_key = ["rank", "object_label"]
        successors = self.popularity.withColumn(
            "rank", expr(f"explode(sequence(rank - {k}, rank - 1))")
        )
        candidates = successors.join(
            materialize(anchor_ranks.select(*rank_key).distinct()),
            rank_key,
            "left_semi",
        )
        return skew_join(
            anchor_ranks, pack_candidates(candidates, rank_key, "prior")[0], rank_key
        )


def evaluate_hit_rates(
    model: NeighbourModel,
    training: DataFrame,
    holdout: DataFrame,
    recommendations: DataFrame,
    k: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Compare the model's `recommendations` with the popularity baseline on later views in `holdout`.

    Test users are those in `training` who later view an object that could be recommended to them.
    Returns (method, n_test_users, n_hits, hit_rate).
    """
    targets = materialize(
        holdout.select(*USER_OBJECT_KEY)
        .distinct()
        .join(training, USER_OBJECT_KEY, "left_anti")
        .join(model.popularity, OBJECT_KEY, "left_semi")
        .join(training.select(*VIEWER_KEY).distinct(), VIEWER_KEY, "left_semi")
    )
    test_user_history = skew_join(
        training, targets.select(*VIEWER_KEY).distinct(), VIEWER_KEY, "left_semi"
    )
    predictions = union_all(
        recommendations.selectExpr(*USER_OBJECT_KEY, "'model' AS method"),
        model.most_popular(materialize(test_user_history), k).selectExpr(
            *USER_OBJECT_KEY, "'popularity' AS method"
        ),
    )
    user_hits = aggregate(
        targets.join(predictions, USER_OBJECT_KEY, "left"),
        VIEWER_KEY,
        "any(method <=> 'model') AS model",
        "any(method <=> 'popularity') AS popularity",
    )
    totals = user_hits.selectExpr(
        "count(*) AS n_test_users",
        "count_if(model) AS model",
        "count_if(popularity) AS popularity",
    )
    return totals.unpivot(
        "n_test_users", ["model", "popularity"], "method", "n_hits"
    ).selectExpr(
        "method",
        "n_test_users",
        "n_hits",
        "try_divide(n_hits, n_test_users) AS hit_rate",
    )
