"""Tests that per-user recommendations are exact and aggregate scores without shuffling individual candidates."""

import random
from collections import Counter

import pytest

from graphweft.operators.views import offers, recommend
from graphweft.operators.views.model import NeighbourModel
from graphweft.plans.scratch import materialize
from tests.support import assert_rows, plan_text, rows, table

RECOMMENDATION_COLUMNS = ("user_id", "rank", "object_id", "score")


@pytest.fixture(scope="module")
def viewed():
    rng = random.Random(3)
    return {
        user: set(rng.sample(range(40), 30 if user < 2 else rng.randint(1, 5)))
        for user in range(60)
    }


@pytest.fixture(scope="module")
def audience(spark, viewed):
    interactions = [
        (user, item, "job") for user, items in viewed.items() for item in items
    ]
    return materialize(
        table(
            spark, "user_id BIGINT, object_id BIGINT, object_label STRING", interactions
        )
    )


@pytest.fixture(scope="module")
def model(spark, audience):
    fitted = NeighbourModel.fit(
        audience, table(spark, "object_id BIGINT, object_label STRING", [(7, "job")])
    )
    return NeighbourModel(
        materialize(fitted.neighbours), materialize(fitted.popularity)
    )


def expected_top_ten(viewed, score_fn):
    for user, items in viewed.items():
        scores = score_fn(items)
        unseen = sorted(scores.keys() - items, key=lambda item: (-scores[item], item))
        yield from (
            (user, rank, item, scores[item]) for rank, item in enumerate(unseen[:10], 1)
        )


def assert_ranked_in_explode_stage(recs_df):
    last_stage = plan_text(recs_df).split("Exchange")[0]
    assert "Generate inline(offers" in last_stage


def test_popular_objects_are_ranked_in_explode_stage(model, audience, viewed):
    priors = dict(rows(model.popularity.select("object_id", "prior")))
    recs_df = model.most_popular(audience)
    assert_ranked_in_explode_stage(recs_df)
    assert_rows(
        recs_df.select(*RECOMMENDATION_COLUMNS),
        expected_top_ten(viewed, lambda items: priors),
    )


def test_model_recommendations_are_independent_of_partition_count(
    model, audience, viewed, monkeypatch
):
    priors = dict(model.popularity.select("object_id", "prior").collect())
    weights = rows(
        model.neighbours.selectExpr(
            "seed_id", "object_id", "CAST(weight AS DECIMAL(8, 7))"
        )
    )

    def compute_scores(items):
        weight_sums = sum(
            (
                Counter({item: weight})
                for seed, item, weight in weights
                if seed in items
            ),
            Counter(),
        )
        return {
            item: float(weight_sums[item]) + prior for item, prior in priors.items()
        }

    default_df = model.recommend(audience)
    assert_ranked_in_explode_stage(default_df)
    monkeypatch.setattr(offers, "OFFERS_PER_TASK", 400)
    repartitioned_df = model.recommend(audience)
    assert (
        repartitioned_df.rdd.getNumPartitions() > 2 * default_df.rdd.getNumPartitions()
    )
    for recs_df in (default_df, repartitioned_df):
        assert_rows(
            recs_df.select(*RECOMMENDATION_COLUMNS),
            expected_top_ten(viewed, compute_scores),
        )


def test_item_recommendation_scores_are_aggregated_in_explode_stage(audience, viewed):
    item_recs_df = materialize(recommend.recommend_all(audience))
    item_scores = rows(item_recs_df.select("seed_id", "object_id", "score"))

    def compute_scores(items):
        return sum(
            (
                Counter({item: score})
                for seed, item, score in item_scores
                if seed in items
            ),
            Counter(),
        )

    recs_df = recommend.recommend_for_users(audience, item_recs_df)
    assert_ranked_in_explode_stage(recs_df)
    assert_rows(
        recs_df.select(*RECOMMENDATION_COLUMNS),
        expected_top_ten(viewed, compute_scores),
    )
