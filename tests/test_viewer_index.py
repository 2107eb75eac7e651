"""Test that the viewer bitmap index stays exact across merges and avoids scanning the stored views."""

import random
from datetime import UTC, datetime
from itertools import combinations

import pytest

from graphweft.functions.calendar import SECONDS_PER_DAY
from graphweft.jobs.graph_answers import answer_request
from graphweft.jobs.view_graph import GraphStore
from graphweft.jobs.viewer_index import ViewerIndex
from graphweft.operators.views import bitmaps
from graphweft.operators.views.graph import ViewGraph
from graphweft.operators.views.lookups import count_viewers_by_dates
from graphweft.sources.commits import CommitLog
from graphweft.sources.stored import StoredTable
from tests.support import assert_rows, plan_text, record_calls, table, unreadable

EVENTS_SCHEMA = "event_id BIGINT, received_at TIMESTAMP, object_label STRING, object_id BIGINT, user_id BIGINT, view_ts BIGINT"
REQUESTS_SCHEMA = (
    "request_id BIGINT, object_label STRING, object_id BIGINT, dates ARRAY<STRING>"
)
DATES = ["1970-01-01", "1970-01-02", "1970-01-03", "1970-01-04"]
REQUEST_CASES = [
    (job, days)
    for job in range(4)
    for n in range(5)
    for days in combinations(range(4), n)
]


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, str(tmp_path))


def merge(store, views):
    """Merge (job, user, day) tuples into the store as view events."""
    now = datetime.now(UTC)
    events = [
        (n, now, "job", job, user, day * SECONDS_PER_DAY)
        for n, (job, user, day) in enumerate(views)
    ]
    store.merge(table(store.spark, EVENTS_SCHEMA, events))


def assert_exact_counts(store, views):
    requests = [
        (n, "job", job, [DATES[day] for day in days])
        for n, (job, days) in enumerate(REQUEST_CASES)
    ]
    counts = [
        len({user for job_id, user, day in views if job_id == job and day in days})
        for job, days in REQUEST_CASES
    ]
    result = count_viewers_by_dates(
        table(store.spark, REQUESTS_SCHEMA, requests), ViewerIndex(store).read()
    )
    assert_rows(result, enumerate(counts))


def test_counts_are_exact_with_late_and_duplicate_views_before_and_after_refresh(
    store, monkeypatch
):
    monkeypatch.setattr(bitmaps, "VIEWS_PER_BUCKET", 16)
    rng = random.Random(1)
    views = [
        (rng.choice([0, 0, 0, 1, 2]), rng.randrange(60), rng.randrange(4))
        for _ in range(300)
    ]
    for batch in (views[:80], views[80:260]):
        merge(store, batch)
        ViewerIndex(store).refresh()
    merge(store, views[240:])
    assert_exact_counts(store, views)
    assert ViewerIndex(store).compact().where("sign < 0").isEmpty()
    ViewerIndex(store).refresh()
    assert_exact_counts(store, views)


def test_refresh_writes_only_changed_viewers_and_queries_do_not_scan_views(
    store, tmp_path
):
    merge(
        store, [(0, user, day) for user in range(2000) for day in (1, 2)] + [(1, 7, 0)]
    )
    ViewerIndex(store).refresh()
    merge(store, [(0, 5, 0), (0, -1, 0)])
    with unreadable(tmp_path / "view_edges"), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        ViewerIndex(store).refresh()

    written_df = (
        ViewerIndex(store)
        .refresh()
        .selectExpr("object_id", "sign", "inline(map_values(daily))")
    )
    assert_rows(
        written_df.groupBy("object_id", "sign").sum("n_first"), [(0, -1, 1), (0, 1, 2)]
    )
    with unreadable(tmp_path / "view_edges"):
        assert ViewerIndex(store).refresh().isEmpty()
        assert_rows(
            answer_request(store, "count_by_dates", "job", 0, dates=DATES[:2]),
            [(0, None, 2001)],
        )
        assert_rows(
            answer_request(store, "most_viewed", "job", dates=DATES[:1]),
            [(1, 0, 2), (2, 1, 1)],
        )


def test_audience_and_daily_counts_each_use_one_shuffle(store, monkeypatch):
    write_plans = record_calls(
        monkeypatch,
        StoredTable,
        "_write",
        lambda target, df, *_: (target, plan_text(df)),
    )
    merge(store, [(0, 1, 0), (0, 1, 1), (0, 2, 1)])
    assert dict(write_plans)[store.audience].count("Exchange") == 1
    assert_rows(store.read_audience(), [("job", 0, 1), ("job", 0, 2)])

    ViewerIndex(store).refresh()
    counts = ViewerIndex(store).read().daily_counts()
    assert "Generate" in plan_text(counts).partition("Exchange")[0]
    assert_rows(
        counts.selectExpr("unix_date(view_date)", "n_viewers", "n_first"),
        [(0, 1, 1), (1, 2, 1)],
    )


def test_in_progress_write_is_deferred_to_the_next_refresh(store):
    merge(store, [(0, 1, 0)])
    pending_df = store.views.read().selectExpr(
        "* EXCEPT (user_id, version)", "2L user_id", f"{store.version}L version"
    )
    CommitLog(store.spark, store.views.path).announce()
    ViewerIndex(store).refresh()
    store.views.append(pending_df)
    assert_exact_counts(store, [(0, 1, 0), (0, 2, 0)])


def test_empty_or_overwritten_graph_has_no_index(store):
    assert ViewerIndex(store).refresh().isEmpty() and not ViewerIndex(store).exists()
    assert_exact_counts(store, [])
    merge(store, [(0, 1, 0), (0, 2, 1)])
    ViewerIndex(store).refresh()
    graph = store.read()
    store.write(
        ViewGraph(graph.vertices, graph.views.where("user_id = 2"), graph.status)
    )
    assert not ViewerIndex(store).exists()
    assert_exact_counts(store, [(0, 2, 1)])
