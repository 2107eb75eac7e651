"""Co-view recommendations of the form "people who viewed this also viewed".

A candidate's score is the number of distinct users who viewed both it and the seed. Candidates
share the seed's label and are never hidden, though the seed may be. Ties are broken by ascending id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc

from graphweft.operators.views.charts import DEFAULT_PAGE_SIZE
from graphweft.operators.views.events import USER_OBJECT_KEY, OBJECT_KEY, VIEWER_KEY
from graphweft.operators.views.offers import top_k_unseen, pack_candidates
from graphweft.plans.frames import (
    aggregate,
    skew_join,
    run_concurrently,
    union_all,
    with_match_flag,
)
from graphweft.plans.pairs import Pairing, unordered_pairs
from graphweft.plans.ranking import join_top_ranks, top_k
from graphweft.plans.scratch import materialize, materialize_measured

SEED_KEY = ["seed_id", "object_label"]
_RANK_KEY = ["object_label", "seed_id", "rank"]


def coview_counts(audience: DataFrame) -> DataFrame:
    """Count the shared viewers (`n_shared`) of each co-viewed pair of objects with the same label."""
    pairs = unordered_pairs(
        audience.withColumnRenamed("object_id", "object"), VIEWER_KEY, "object"
    )
    return aggregate(
        pairs, ["object_label", "object_a", "object_b"], "count(*) AS n_shared"
    )


def recommend(requests: DataFrame, audience: DataFrame, hidden: DataFrame) -> DataFrame:
    """Return a page of recommendations for each request, as (request_id, rank, object_id, score).

    A request identifies its seed by object_label and object_id. Its `exclude_ids` are removed from the
    ranking before `page_size` rows are taken at the 0-based offset `page_start`. Each seed
    is ranked once, and only to the depth that its requests need.
    """
    page_requests = (
        requests.selectExpr(
            "request_id",
            "object_label",
            "object_id AS seed_id",
            "BIGINT(coalesce(page_start, 0)) AS page_start",
            f"coalesce(page_size, {DEFAULT_PAGE_SIZE}) AS page_size",
            "array_union(array(object_id), coalesce(array_compact(exclude_ids), array())) AS banned",
        )
        .where("seed_id IS NOT NULL AND page_start >= 0 AND page_size > 0")
        .selectExpr("*", "page_start + page_size + size(banned) AS reach")
    )
    seeds, k = materialize_measured(
        aggregate(page_requests, SEED_KEY, "max(reach) AS depth"),
        "coalesce(max(depth), 1)",
    )
    ranking = _pair_with_candidates(audience, hidden, seeds).best_partners(
        [*SEED_KEY, "depth"], OBJECT_KEY, k, "depth"
    )

    # Of the rows before the page offset, only the excluded ones matter: each shifts later ranks up by one.
    candidates = (
        join_top_ranks(page_requests, ranking.drop("depth"), SEED_KEY, "reach")
        .selectExpr("*", "array_contains(banned, object_id) AS is_banned")
        .where("rank > page_start OR is_banned")
    )
    n_excluded = count_if("is_banned").over(
        Window.partitionBy("request_id").orderBy("rank")
    )
    return (
        candidates.withColumn("rank", col("rank") - n_excluded)
        .where("NOT is_banned AND rank > page_start AND rank <= page_start + page_size")
        .select("request_id", "rank", "object_id", "score")
    )


def recommend_all(
    audience: DataFrame,
    hidden: DataFrame | None = None,
    k: int = DEFAULT_PAGE_SIZE,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Compute the first page of recommendations for every viewed object, or only for the distinct `seeds`."""
    # Fetch k + 1 rows: a seed shares all its viewers with itself, so it may appear in its own ranking.
    ranking = _pair_with_candidates(audience, hidden, seeds).best_partners(
        SEED_KEY, OBJECT_KEY, k + 1
    )
    candidates = ranking.where("object_id != seed_id")
    pages = top_k(candidates, SEED_KEY, [desc("score"), "object_id"], k)
    return pages.select(*_RANK_KEY, "object_id", "score")


def recommend_for_users(
    audience: DataFrame, pages: DataFrame, k: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Rank each user's unseen objects by their total score across the pages of all objects the user viewed."""
    packed_pages, page_size = pack_candidates(pages, SEED_KEY, "score")
    recommendations = top_k_unseen(
        skew_join(_as_seeds(audience), packed_pages, SEED_KEY),
        audience,
        "sum(score)",
        k,
        page_size,
    )
    return recommendations.select(
        "user_id", "object_label", "rank", "object_id", "score"
    )


def recompute_affected_pages(
    pages: DataFrame,
    audience: DataFrame,
    new_links: DataFrame,
    hidden_before: DataFrame,
    hidden: DataFrame,
    k: int = DEFAULT_PAGE_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new pages of the seeds whose page may have changed.

    A pair's score can only increase if one of its objects gained a viewer or was restored, so only those
    pairs are scored and then merged with the stored pages. A seed is fully recomputed only if it is such
    an object itself or its page contains an object that is now hidden.
    """
    newly_viewed = new_links.select(*OBJECT_KEY)
    changed_objects = (
        union_all(newly_viewed, hidden_before)
        .distinct()
        .join(hidden, OBJECT_KEY, "left_anti")
    )
    invalidated_seeds = skew_join(pages, hidden, OBJECT_KEY, "left_semi").select(
        *SEED_KEY
    )
    recompute_seeds, candidate_links = run_concurrently(
        pages.sparkSession,
        lambda: materialize(
            union_all(
                newly_viewed.toDF(*SEED_KEY),
                changed_objects.toDF(*SEED_KEY),
                invalidated_seeds,
            ).distinct()
        ),
        lambda: materialize(
            skew_join(
                audience.select(*USER_OBJECT_KEY),
                changed_objects,
                OBJECT_KEY,
                "left_semi",
            )
        ),
    )
    # Filter out the fully recomputed seeds first: they tend to be popular and account for most links.
    remaining_links = skew_join(
        _as_seeds(audience), recompute_seeds, SEED_KEY, "left_anti"
    )
    affected_links = materialize(
        skew_join(
            remaining_links,
            candidate_links.select(*VIEWER_KEY).distinct(),
            VIEWER_KEY,
            "left_semi",
        )
    )
    new_scores = materialize(
        Pairing(affected_links, candidate_links, VIEWER_KEY).best_partners(
            SEED_KEY, OBJECT_KEY, k
        )
    )

    pages_to_merge = pages.join(new_scores, SEED_KEY, "left_semi")
    merged_scores = aggregate(
        union_all(pages_to_merge, new_scores),
        [*SEED_KEY, "object_id"],
        "max(score) AS score",
    )
    return (
        union_all(pages_to_merge, pages.join(recompute_seeds, SEED_KEY, "left_semi")),
        union_all(
            top_k(merged_scores, SEED_KEY, [desc("score"), "object_id"], k),
            recommend_all(audience, hidden, k, recompute_seeds),
        ),
    )


def diff_pages(old_pages: DataFrame, new_pages: DataFrame) -> DataFrame:
    """List each seed and rank where two sets of pages differ, with null for a missing side."""
    old, new = (
        pages.selectExpr(
            *SEED_KEY,
            "rank",
            f"object_id AS {side}_object_id",
            f"score AS {side}_score",
        )
        for side, pages in (("old", old_pages), ("new", new_pages))
    )
    return (
        old.join(new, [*SEED_KEY, "rank"], "full")
        .where("NOT (old_object_id <=> new_object_id AND old_score <=> new_score)")
        .select(*_RANK_KEY, "old_object_id", "old_score", "new_object_id", "new_score")
    )


def backtest(views: DataFrame, cutoff_ts: int, k: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Compute the hit rate per label, using each user's last view before the cutoff as the seed.

    `views` must have `view_ts` and `event_id`; those before `cutoff_ts` (epoch seconds) are the training set.
    A test case is a user with a training view and a later view of an object that is new to them. It counts
    as a hit if the seed's page contains such an object.
    """
    history = materialize(
        aggregate(
            views,
            USER_OBJECT_KEY,
            f"max(if(view_ts < {cutoff_ts}, struct(view_ts, event_id), NULL)) AS seen",
        )
    )
    training = history.where("seen IS NOT NULL")
    targets = history.where("seen IS NULL")
    latest_views = aggregate(training, VIEWER_KEY, "max_by(object_id, seen) AS seed_id")
    test_cases = materialize(
        latest_views.join(
            targets.select(*VIEWER_KEY).distinct(), VIEWER_KEY, "left_semi"
        )
    )

    pages = recommend_all(
        training.select(*USER_OBJECT_KEY),
        k=k,
        seeds=test_cases.select(*SEED_KEY).distinct(),
    )
    hits = skew_join(test_cases, pages, SEED_KEY).join(
        targets, USER_OBJECT_KEY, "left_semi"
    )
    return aggregate(
        with_match_flag(test_cases, hits, VIEWER_KEY, "hit"),
        ["object_label"],
        "count(*) AS n_cases",
        "count_if(hit) AS n_hits",
        "count_if(hit) / count(*) AS hit_rate",
    )


def _as_seeds(audience: DataFrame) -> DataFrame:
    return audience.selectExpr(*VIEWER_KEY, "object_id AS seed_id")


def _pair_with_candidates(
    audience: DataFrame, hidden: DataFrame | None, seeds: DataFrame | None
) -> Pairing:
    left = _as_seeds(audience)
    right = audience.select(*USER_OBJECT_KEY)
    if seeds is not None:
        left = skew_join(left, seeds, SEED_KEY)
    if hidden is not None:
        right = skew_join(right, hidden, OBJECT_KEY, "left_anti")
    return Pairing(left, right, VIEWER_KEY)
