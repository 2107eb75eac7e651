"""Tests for resampling (dropping and replicating) rows by key."""

import pytest

from graphweft.llm.rows import ROW_KEY, row_key_exprs, resample_rows
from graphweft.plans.frames import aggregate
from graphweft.plans.scratch import materialize
from tests.support import assert_rows, plan_text, settings, table

SCHEMA = "doc_id BIGINT, text STRING, n_rows INT, n_copies INT"
# Every combination of 1-3 input rows and 0-4 output copies, with unique, duplicate and null IDs.
CASES = [
    (doc_id, f"{n_rows} to {n_copies}", n_rows, n_copies)
    for n_rows in (1, 2, 3)
    for n_copies in range(5)
    for doc_id in (10 * n_rows + n_copies, 0, None)
] + [(1, None, 2, 1), (1, "", 1, 2)]


def run_take_rows(spark, cases):
    docs = materialize(
        table(spark, SCHEMA, [case for case in cases for _ in range(case[2])])
    )
    keyed_df = docs.selectExpr(*row_key_exprs(), "n_copies")
    return resample_rows(
        docs,
        aggregate(keyed_df, ROW_KEY, "count(*) AS n_rows", "max(n_copies) AS n_copies"),
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_returns_requested_number_of_copies(spark, broadcast_limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_rows(
            run_take_rows(spark, CASES),
            [case for case in CASES for _ in range(case[3])],
        )


def test_small_change_set_uses_broadcast_join_without_shuffle(spark):
    plan = plan_text(run_take_rows(spark, [case for case in CASES if case[2] == 1]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
