"""Point-in-time evaluation of point requests against the graph state at request time."""

from pyspark.sql import DataFrame

from graphweft.operators.views.events import USER_OBJECT_KEY, OBJECT_KEY
from graphweft.operators.views.lookups import filter_by_kind
from graphweft.plans.frames import aggregate, skew_join, union_all
from graphweft.plans.ranking import with_running_aggregates


def replay_requests(
    requests: DataFrame, views: DataFrame, commands: DataFrame
) -> DataFrame:
    """Answer `count_views`, `is_viewed` and `is_hidden` requests as of their `asked_at` timestamp.

    `views` must include `received_at`, and `commands` must contain only valid commands. Returns
    (request_id, request_kind, answer), with boolean answers encoded as 1 and 0.
    """
    first_views = aggregate(views, USER_OBJECT_KEY, "min(received_at) AS moment")

    viewed_requests = filter_by_kind(requests, "is_viewed")
    viewed_answers = skew_join(
        viewed_requests,
        first_views.join(viewed_requests, USER_OBJECT_KEY, "left_semi"),
        USER_OBJECT_KEY,
        "left",
    ).selectExpr(
        "request_id", "request_kind", "if(moment <= asked_at, 1L, 0L) AS answer"
    )

    # Union first views, commands and requests into one timeline per object. On timestamp ties,
    # requests sort last because the other rows have a null request_id and nulls sort first.
    requested_objects = (
        filter_by_kind(requests, "count_views").select(*OBJECT_KEY).distinct()
    )
    requested_views = skew_join(first_views, requested_objects, OBJECT_KEY, "left_semi")
    new_viewer_counts = aggregate(
        requested_views, [*OBJECT_KEY, "moment"], "count(*) AS n_viewers"
    )
    latest_commands = aggregate(
        commands.selectExpr("*", "issued_at AS moment"),
        [*OBJECT_KEY, "moment"],
        "max(struct(issued_at, command_id, hidden)) AS command",
    )
    object_requests = filter_by_kind(requests, "count_views", "is_hidden").selectExpr(
        *OBJECT_KEY, "asked_at AS moment", "request_id", "request_kind"
    )
    timeline = union_all(
        object_requests, new_viewer_counts, latest_commands, pad=True
    ).fillna(0, ["n_viewers"])
    history = with_running_aggregates(
        timeline,
        OBJECT_KEY,
        ["moment", "request_id"],
        sums=["n_viewers"],
        maxima=["command"],
    )
    object_answers = history.where("request_id IS NOT NULL").selectExpr(
        "request_id",
        "request_kind",
        "if(request_kind = 'count_views', n_viewers, if(command.hidden, 1L, 0L)) AS answer",
    )
    return union_all(viewed_answers, object_answers)
