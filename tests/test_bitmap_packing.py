"""Tests for bitmap packing, which shuffles the views once and is shared by all date-list queries."""

import random
from datetime import date

import pyarrow as pa
import pytest

from graphweft.operators.views import bitmaps
from graphweft.operators.views.bitmap_packing import pack_buckets
from graphweft.queries import views, views_sql
from tests.support import assert_matches_sql, record_calls


def expected_daily_stats(visits):
    days_by_user = {
        user: sorted({day for visitor, day in visits if visitor == user})
        for user, _ in visits
    }
    sorted_users = sorted(
        days_by_user, key=lambda user: (-len(days_by_user[user]), user)
    )
    for day in sorted({day for _, day in visits}):
        active = {
            index: days_by_user[user]
            for index, user in enumerate(sorted_users)
            if day in days_by_user[user]
        }
        n_first = sum(days[0] == day for days in active.values())
        n_once = list(active.values()).count([day])
        yield day, len(active), n_first, n_once, sum(
            1 << index for index, days in active.items() if len(days) > 1
        )


def unpack_daily_bitmaps(daily):
    for day, stats in daily:
        bits = sum(
            word % 2**64 << 64 * index for index, word in enumerate(stats["bitmap"])
        )
        yield day, stats["n_viewers"], stats["n_first"], stats["n_once"], bits


@pytest.mark.parametrize("batch_size", [1, 7, 5000])
def test_bucket_packing_is_independent_of_batch_boundaries(batch_size):
    rng = random.Random(2)
    sizes = {9: 1500, 4: 1, 5: 6, -1: 40}
    visits = {
        bucket: [
            (rng.randrange(-100, 200), date(2024, 3, rng.randint(1, 5)))
            for _ in range(size)
        ]
        for bucket, size in sizes.items()
    }
    records = [
        {"bucket": bucket, "user_id": user, "view_date": day}
        for bucket in sizes
        for user, day in visits[bucket]
    ]
    packed = pa.Table.from_batches(
        pack_buckets(["bucket"], pa.Table.from_pylist(records).to_batches(batch_size))
    )
    actual = [
        (row["bucket"], list(unpack_daily_bitmaps(row["daily"])))
        for row in packed.to_pylist()
    ]
    assert sorted(actual) == sorted(
        (bucket, list(expected_daily_stats(visits[bucket]))) for bucket in sizes
    )


def test_counts_and_rankings_share_materialized_bitmaps(spark, data_dir, monkeypatch):
    materialized_columns = record_calls(
        monkeypatch, bitmaps, "materialize", lambda df, _: df.columns
    )
    assert_matches_sql(
        views.stored_graph_answers(spark, data_dir), data_dir, views_sql.MIXED_ANSWERS
    )
    assert sum("daily" in columns for columns in materialized_columns) == 1
