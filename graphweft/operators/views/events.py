"""Validation of raw view events and of hide and show commands."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from graphweft.functions.calendar import MAX_EPOCH_SECONDS, epoch_to_date
from graphweft.plans.frames import aggregate, union_all

# Keys start with an id rather than the label: Spark sorts fastest when the first key column differs.
OBJECT_KEY = ["object_id", "object_label"]
VIEWER_KEY = ["user_id", "object_label"]
USER_OBJECT_KEY = ["user_id", *OBJECT_KEY]
VIEW_KEY = [*USER_OBJECT_KEY, "view_date"]

# Maps each rejection reason to the predicate that a valid row must satisfy.
_VIEW_RULES = {
    "missing_label": "object_label IS NOT NULL",
    "missing_object": "object_id IS NOT NULL",
    "missing_user": "user_id IS NOT NULL",
    "missing_time": "view_ts IS NOT NULL",
    "time_out_of_range": f"view_ts >= 0 AND view_ts <= {MAX_EPOCH_SECONDS}",
}
_COMMAND_RULES = {
    "missing_label": "object_label IS NOT NULL",
    "missing_object": "object_id IS NOT NULL",
    "unknown_command": "command IN ('hide', 'show')",
}


def valid_views(events: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Keep complete events from the years 1970 to 9999 and add their date in `time_zone` as `view_date`."""
    valid_events = events.where(" AND ".join(_VIEW_RULES.values()))
    return valid_events.withColumn("view_date", epoch_to_date("view_ts", time_zone))


def invalid_views(events: DataFrame) -> DataFrame:
    """Return the events that `valid_views` rejects, each with a `reason`."""
    return _find_invalid_rows(events, _VIEW_RULES)


def valid_commands(commands: DataFrame) -> DataFrame:
    """Keep exact `hide` and `show` commands with a non-null object key, mapping `command` to a boolean `hidden`."""
    return commands.where(" AND ".join(_COMMAND_RULES.values())).selectExpr(
        *OBJECT_KEY, "command = 'hide' AS hidden", "command_id", "issued_at"
    )


def invalid_commands(commands: DataFrame) -> DataFrame:
    """Return the commands that `valid_commands` rejects, each with a `reason`."""
    return _find_invalid_rows(commands, _COMMAND_RULES)


def latest_status(status_changes: DataFrame) -> DataFrame:
    """Deduplicate valid commands to the latest per object, ordered by `issued_at` and then `command_id`."""
    latest = aggregate(
        status_changes,
        OBJECT_KEY,
        "max(struct(issued_at, command_id, hidden)) AS latest",
    )
    return latest.select(
        *OBJECT_KEY, "latest.hidden", "latest.command_id", "latest.issued_at"
    )


def hidden_objects(commands: DataFrame) -> DataFrame:
    """Return the objects that are soft-deleted after applying the raw commands."""
    return latest_status(valid_commands(commands)).where("hidden").select(*OBJECT_KEY)


def visible_objects(views: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the viewed or previously hidden objects that aren't hidden now; `restored` flags the latter."""
    status = aggregate(
        valid_commands(commands),
        OBJECT_KEY,
        "max(struct(issued_at, command_id, hidden)).hidden AS hidden",
        "any(hidden) AS restored",
    )
    viewed_objects = views.selectExpr(
        *OBJECT_KEY, "false AS hidden", "false AS restored"
    )
    known_objects = union_all(viewed_objects, status.where("restored"))
    merged = aggregate(
        known_objects, OBJECT_KEY, "any(hidden) AS hidden", "any(restored) AS restored"
    )
    return merged.where("NOT hidden").select("object_label", "object_id", "restored")


def filter_by_dates(views: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Keep the views on the given dates; an empty list matches no rows."""
    return views.where(col("view_date").isin(list(dates)))


def distinct_user_objects(views: DataFrame) -> DataFrame:
    """Return the distinct user-object pairs in `views`."""
    return views.select(*USER_OBJECT_KEY).distinct()


def collect_visit_days(views: DataFrame) -> DataFrame:
    """Collect the sorted, distinct view dates of each user and object as `visits`.

    Array size is bounded by the date range, regardless of duplicate views.
    """
    return aggregate(
        views, USER_OBJECT_KEY, "sort_array(collect_set(view_date)) AS visits"
    )


def _find_invalid_rows(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'" for reason, rule in rules.items()
    )
    return df.selectExpr("*", f"CASE {when_clauses} END AS reason").where(
        "reason IS NOT NULL"
    )
