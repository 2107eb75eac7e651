"""Serve and maintain "also viewed" recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from graphweft.operators.views import recommend
from graphweft.operators.views.charts import DEFAULT_PAGE_SIZE
from graphweft.operators.views.events import distinct_user_objects
from graphweft.operators.views.recommend import SEED_KEY
from graphweft.plans.frames import run_concurrently
from graphweft.plans.scratch import materialize, materialize_measured
from graphweft.sources.stored import KeyedTable

_PAGE_SCHEMA = (
    "object_label STRING, seed_id BIGINT, rank BIGINT, object_id BIGINT, score BIGINT"
)


def materialize_inputs(
    views: DataFrame, hidden: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the distinct user-object pairs and hidden objects, which the recommender reads repeatedly."""
    user_objects, hidden = run_concurrently(
        views.sparkSession,
        lambda: materialize(distinct_user_objects(views)),
        lambda: materialize(hidden),
    )
    return user_objects, hidden


def answer_requests(
    requests: DataFrame, views: DataFrame, hidden: DataFrame
) -> DataFrame:
    """Return (request_id, rank, object_id, score) recommendations for a table of requests."""
    return recommend.recommend(requests, *materialize_inputs(views, hidden))


def answer_request(
    views: DataFrame,
    hidden: DataFrame,
    object_label: str,
    object_id: int,
    page_start: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
    exclude_ids: Sequence[int] = (),
) -> DataFrame:
    """Return (rank, object_id, score) recommendations for a single request, ordered by rank.

    Only views by users who viewed the seed object are shuffled.
    """
    label_views = views.where(col("object_label") == object_label)
    seed_viewers = materialize(
        label_views.where(col("object_id") == object_id).select("user_id").distinct()
    )
    relevant_views = label_views.join(seed_viewers, "user_id", "left_semi")
    request = views.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("request_id"),
        lit(object_label).alias("object_label"),
        lit(object_id).cast("bigint").alias("object_id"),
        lit(page_start).alias("page_start"),
        lit(page_size).alias("page_size"),
        lit(list(exclude_ids)).cast("array<bigint>").alias("exclude_ids"),
    )
    return (
        answer_requests(request, relevant_views, hidden)
        .drop("request_id")
        .orderBy("rank")
    )


class RecommendationTable:
    """Stores the precomputed first page of recommendations for every object."""

    def __init__(
        self, spark: SparkSession, path: str, page_size: int = DEFAULT_PAGE_SIZE
    ):
        self.pages = KeyedTable(
            spark, path, _PAGE_SCHEMA, [*SEED_KEY, "rank"], merge_every=4
        )
        self.page_size = page_size

    def build(self, user_objects: DataFrame, hidden: DataFrame) -> DataFrame:
        """Compute all pages, overwrite the table with them and return them."""
        return self.pages.replace(
            recommend.recommend_all(user_objects, hidden, self.page_size)
        )

    def refresh(
        self,
        user_objects: DataFrame,
        new_user_objects: DataFrame,
        previous_hidden: DataFrame,
        hidden: DataFrame,
    ) -> DataFrame:
        """Incrementally update the table and return the changes.

        `user_objects` and `hidden` are the current state. `new_user_objects` holds the pairs added since
        the last build or refresh, and `previous_hidden` the objects that were hidden at that time. Only
        pairs that these changes can affect are rescored, and only changed rows are written.
        """
        old_pages, new_pages = recommend.recompute_affected_pages(
            self.pages.read(),
            user_objects,
            new_user_objects,
            previous_hidden,
            hidden,
            self.page_size,
        )
        changes, n_changes = materialize_measured(
            recommend.diff_pages(old_pages, new_pages)
        )
        if n_changes:
            updates = changes.selectExpr(
                *SEED_KEY, "rank", "new_object_id AS object_id", "new_score AS score"
            )
            self.pages.upsert(updates, delete_when="object_id IS NULL")
        return changes
