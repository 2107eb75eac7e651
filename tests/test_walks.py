"""Tests for random walk score propagation over adjacency lists."""

import pytest

from graphweft.operators.views import walks
from tests.support import record_calls, rows, table


def test_hub_adjacency_lists_are_chunked_without_materializing_edge_table(
    spark, monkeypatch
):
    links = [(user, item, "job") for user in range(40) for item in range(30)]
    audience = table(
        spark,
        "user_id BIGINT, object_id BIGINT, object_label STRING",
        [*links, (99, 99, "job")],
    )
    hidden = table(spark, "object_id BIGINT, object_label STRING", [(1, "job")])
    monkeypatch.setattr(walks, "_LIST_LENGTH", 16)
    materialized_row_counts = record_calls(
        monkeypatch, walks, "materialize", lambda *call: call[-1].count()
    )
    scores = dict(
        rows(
            walks.random_walk_scores(audience, hidden, steps=3).select(
                "object_id", "score"
            )
        )
    )
    assert scores == pytest.approx(dict.fromkeys(range(2, 30), 0.85 / 30))
    assert max(materialized_row_counts) == 30 * 3 + 1
