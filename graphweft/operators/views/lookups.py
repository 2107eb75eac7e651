"""Point lookups on users and objects, evaluated in batch over a table of requests.

Requests have a unique `request_id` and the columns that their lookup needs. Null and unknown
ids never raise an error: they return false, 0 or no rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from graphweft.functions.calendar import (
    parse_distinct_dates,
    parse_dates,
    timestamp_to_date,
    week_start,
)
from graphweft.operators.views.bitmaps import ViewerBitmaps
from graphweft.operators.views.events import (
    USER_OBJECT_KEY,
    OBJECT_KEY,
    VIEW_KEY,
    VIEWER_KEY,
    distinct_user_objects,
)
from graphweft.plans.frames import aggregate, skew_join, with_match_flag


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Filter a mixed request log to the given request kinds."""
    return requests.where(col("request_kind").isin(*kinds))


def is_hidden(requests: DataFrame, hidden: DataFrame) -> DataFrame:
    """Check whether each request's object is soft-deleted, returning (request_id, hidden)."""
    return with_match_flag(requests, hidden, OBJECT_KEY, "hidden").select(
        "request_id", "hidden"
    )


def is_viewed_by_user(requests: DataFrame, views: DataFrame) -> DataFrame:
    """Check whether each request's user ever viewed its object, returning (request_id, viewed)."""
    matched_pairs = distinct_user_objects(views).join(
        requests, USER_OBJECT_KEY, "left_semi"
    )
    return with_match_flag(requests, matched_pairs, USER_OBJECT_KEY, "viewed").select(
        "request_id", "viewed"
    )


def viewed_by(requests: DataFrame, views: DataFrame, hidden: DataFrame) -> DataFrame:
    """List the visible objects of the requested label that each request's user viewed."""
    viewed = distinct_user_objects(views).join(requests, VIEWER_KEY, "left_semi")
    visible = skew_join(viewed, hidden, OBJECT_KEY, "left_anti")
    return (
        requests.select("request_id", *VIEWER_KEY)
        .join(visible, VIEWER_KEY)
        .select("request_id", "object_id")
    )


def count_viewers(requests: DataFrame, views: DataFrame) -> DataFrame:
    """Count the distinct viewers of each request's object, returning (request_id, n_viewers)."""
    return _with_viewer_count(requests, views, OBJECT_KEY).select(
        "request_id", "n_viewers"
    )


def count_viewers_week(
    requests: DataFrame, views: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Count an object's distinct viewers in the Sunday-to-Saturday week of `asked_at`.

    `time_zone` must match the one used to derive `view_date` in `views`.
    """
    dated_requests = requests.withColumn(
        "day", timestamp_to_date("asked_at", time_zone)
    )
    weekly_counts = _with_viewer_count(
        dated_requests.withColumn("week_start", week_start("day")),
        views.withColumn("week_start", week_start("view_date")),
        [*OBJECT_KEY, "week_start"],
    )
    return weekly_counts.selectExpr(
        "request_id", "week_start", "date_add(week_start, 6) AS week_end", "n_viewers"
    )


def count_viewers_by_dates(
    requests: DataFrame, views: DataFrame | ViewerBitmaps
) -> DataFrame:
    """Count the distinct users who viewed each request's object on any of its `dates`.

    Identical queries are deduplicated and evaluated against daily bitmaps rather than per-viewer rows.
    """
    parsed_requests = requests.select(
        "request_id", *OBJECT_KEY, parse_distinct_dates("dates").alias("days")
    )
    counts = ViewerBitmaps.of(views, requests).count(
        parsed_requests.drop("request_id").distinct(), ["days"]
    )
    return skew_join(parsed_requests, counts, [*OBJECT_KEY, "days"], "left").selectExpr(
        "request_id", "coalesce(n_viewers, 0) AS n_viewers"
    )


def view_edges_on_dates(requests: DataFrame, views: DataFrame) -> DataFrame:
    """Summarise the incoming view edges of each request's object for each listed date.

    `branch` is the date's 1-based position in the list, so a date listed twice produces two rows.
    """
    request_dates = requests.select(
        "request_id",
        *OBJECT_KEY,
        posexplode(parse_dates("dates")).alias("position", "view_date")
    )
    daily_stats = aggregate(
        views.select(*VIEW_KEY).distinct(),
        [*OBJECT_KEY, "view_date"],
        "count(*) AS n_edges",
        "min(user_id) AS first_user_id",
    ).join(requests, OBJECT_KEY, "left_semi")
    return skew_join(request_dates, daily_stats, [*OBJECT_KEY, "view_date"]).selectExpr(
        "request_id", "position + 1 AS branch", "view_date", "n_edges", "first_user_id"
    )


def _with_viewer_count(
    requests: DataFrame, views: DataFrame, keys: list[str]
) -> DataFrame:
    counts = aggregate(views, keys, "count(DISTINCT user_id) AS n_viewers")
    # When the requests are small enough to broadcast, Spark pushes this semi join down to the scan.
    requested_counts = counts.join(requests, keys, "left_semi")
    return skew_join(requests, requested_counts, keys, "left").fillna(0, ["n_viewers"])
