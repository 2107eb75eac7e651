"""Serve read-only requests of all kinds using only a stored graph."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, unix_date
from pyspark.sql.types import StructType

from graphweft.functions.calendar import (
    parse_distinct_dates,
    timestamp_to_date,
    week_start,
)
from graphweft.jobs import recommendations
from graphweft.jobs.view_graph import GraphStore
from graphweft.jobs.viewer_index import ViewerIndex
from graphweft.operators.views import charts, lookups
from graphweft.operators.views.bitmaps import ViewerBitmaps
from graphweft.plans.caching import SharedResult
from graphweft.plans.frames import create_empty_table, run_concurrently, union_all
from graphweft.plans.ranking import rank_all
from graphweft.plans.scratch import materialize
from graphweft.sources.tables import SCHEMAS

REQUEST_KINDS = (
    "count_views",
    "count_by_dates",
    "count_week",
    "is_viewed",
    "is_hidden",
    "most_viewed",
    "recommend",
    "viewed_by",
)
# Maximum number of ids to push down as a scan filter; above this, fall back to a full scan.
MAX_PUSHDOWN_IDS = 200
_ANSWER_SCHEMA = "request_id BIGINT, request_kind STRING, rank BIGINT, object_id BIGINT, answer BIGINT"


def answer_requests(store: GraphStore, requests: DataFrame) -> DataFrame:
    """Return (request_id, request_kind, rank, object_id, answer) for a table of requests of mixed kinds.

    Counts and booleans (1 or 0) yield a single row with rank 0. Lists yield one row per object, ranked from 1,
    where `answer` is the viewer count, the score, or null for `viewed_by`. Unknown kinds yield no rows.
    Date-based requests read only the matching week partitions, and requests for a few objects or users read
    only the Parquet pages containing their ids. Requests with date lists use the graph's `ViewerIndex` if it
    exists; otherwise counts and most-viewed rankings share bitmaps that are built on demand.
    """
    index = ViewerIndex(store)
    graph = store.read()
    user_objects = store.read_audience()
    kinds = [
        kind
        for (kind,) in lookups.filter_by_kind(requests, *REQUEST_KINDS)
        .select("request_kind")
        .distinct()
        .collect()
    ]

    def read_week_views(asked: DataFrame, date_col: Column) -> DataFrame:
        # Safe to collect: the number of distinct weeks is bounded by the calendar.
        weeks = (
            asked.select(date_col.alias("day"))
            .select(unix_date(week_start("day")))
            .distinct()
            .collect()
        )
        return store.views.read().where(
            unix_date("week_start").isin([week for (week,) in weeks])
        )

    def read_object_week_views(asked: DataFrame, date_col: Column) -> DataFrame:
        return narrowed(read_week_views(asked, date_col), asked, "object_id")

    def filter_to_seed_viewers(asked: DataFrame) -> DataFrame:
        seed_views = narrowed(graph.views, asked, "object_id")
        return (
            user_objects
            if seed_views is graph.views
            else narrowed(user_objects, seed_views, "user_id")
        )

    def load_all_object_bitmaps() -> ViewerBitmaps:
        if index.exists():
            return index.read()
        return ViewerBitmaps.of(
            read_week_views(
                lookups.filter_by_kind(requests, "count_by_dates", "most_viewed"),
                exploded_dates,
            )
        )

    def handle_count_by_dates(asked: DataFrame) -> DataFrame:
        if "most_viewed" in kinds:
            views = bitmaps.value
        elif index.exists():
            views = index.read(partial(narrowed, asked=asked, column="object_id"))
        else:
            views = read_object_week_views(asked, exploded_dates)
        return _to_scalar_answers(
            lookups.count_viewers_by_dates(asked, views), "n_viewers"
        )

    def handle_most_viewed(asked: DataFrame) -> DataFrame:
        return _to_ranked_answers(
            charts.most_viewed_by_dates(asked, bitmaps.value, graph.visible),
            "n_viewers",
        )

    def handle_viewed_by(asked: DataFrame) -> DataFrame:
        viewed_objects = lookups.viewed_by(
            asked, narrowed(user_objects, asked, "user_id"), graph.hidden
        )
        return _to_ranked_answers(
            rank_all(viewed_objects, ["request_id"], ["object_id"]), "NULL"
        )

    bitmaps = SharedResult(load_all_object_bitmaps)
    exploded_dates = explode(parse_distinct_dates("dates"))
    request_date = timestamp_to_date("asked_at", store.zone)
    handlers: dict[str, Callable[[DataFrame], DataFrame]] = {
        "count_views": lambda asked: _to_scalar_answers(
            lookups.count_viewers(asked, narrowed(graph.views, asked, "object_id")),
            "n_viewers",
        ),
        "count_by_dates": handle_count_by_dates,
        "count_week": lambda asked: _to_scalar_answers(
            lookups.count_viewers_week(
                asked, read_object_week_views(asked, request_date), store.zone
            ),
            "n_viewers",
        ),
        "is_viewed": lambda asked: _to_scalar_answers(
            lookups.is_viewed_by_user(asked, narrowed(user_objects, asked, "user_id")),
            "viewed",
        ),
        "is_hidden": lambda asked: _to_scalar_answers(
            lookups.is_hidden(asked, graph.hidden), "hidden"
        ),
        "most_viewed": handle_most_viewed,
        "recommend": lambda asked: _to_ranked_answers(
            recommendations.answer_requests(
                asked, filter_to_seed_viewers(asked), graph.hidden
            ),
            "score",
        ),
        "viewed_by": handle_viewed_by,
    }

    def make_task(kind: str) -> Callable[[], DataFrame]:
        return lambda: handlers[kind](
            lookups.filter_by_kind(requests, kind)
        ).withColumn("request_kind", lit(kind))

    return union_all(
        create_empty_table(store.spark, _ANSWER_SCHEMA),
        *run_concurrently(store.spark, *map(make_task, kinds)),
    )


def answer_request(
    store: GraphStore,
    kind: str,
    object_label: str,
    object_id: int | None = None,
    user_id: int | None = None,
    dates: Sequence[str] = (),
    page_start: int | None = None,
    page_size: int | None = None,
    exclude_ids: Sequence[int] = (),
    asked_at: datetime | None = None,
) -> DataFrame:
    """Return (rank, object_id, answer) for a single request, ordered by rank; `asked_at` defaults to now."""
    if kind not in REQUEST_KINDS:
        raise ValueError(f"The kind of a request must be one of {REQUEST_KINDS}.")
    page_args = (page_start, page_size, list(exclude_ids))
    request_time = asked_at or datetime.now(UTC)
    values = (
        0,
        kind,
        object_label,
        object_id,
        user_id,
        list(dates),
        *page_args,
        request_time,
    )
    field_values = zip(
        StructType.fromDDL(SCHEMAS["graph_requests"]), values, strict=True
    )
    request = store.spark.range(1, numPartitions=1).select(
        *(
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        )
    )
    return (
        answer_requests(store, materialize(request))
        .select("rank", "object_id", "answer")
        .orderBy("rank")
    )


def narrowed(stored: DataFrame, asked: DataFrame, column: str) -> DataFrame:
    """Filter `stored` to the ids in `asked[column]`, or return it as is if there are too many to push down."""
    ids = [
        value
        for (value,) in asked.select(column)
        .dropna()
        .distinct()
        .limit(MAX_PUSHDOWN_IDS + 1)
        .collect()
    ]
    return (
        stored if len(ids) > MAX_PUSHDOWN_IDS else stored.where(col(column).isin(ids))
    )


def _to_scalar_answers(answers: DataFrame, value_expr: str) -> DataFrame:
    return _to_ranked_answers(
        answers.selectExpr("*", "0L AS rank", "BIGINT(NULL) AS object_id"), value_expr
    )


def _to_ranked_answers(answers: DataFrame, value_expr: str) -> DataFrame:
    return answers.selectExpr(
        "request_id", "rank", "object_id", f"BIGINT({value_expr}) AS answer"
    )
