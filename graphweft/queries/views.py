"""Queries over view events, hide and show commands, and the log of read requests."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphweft.functions.calendar import timestamp_to_date
from graphweft.functions.uids import VIEW_EDGE, entity_id
from graphweft.jobs import graph_answers
from graphweft.jobs.recommendations import (
    RecommendationTable,
    answer_requests,
    materialize_inputs,
)
from graphweft.jobs.view_graph import GraphStore
from graphweft.jobs.viewer_index import ViewerIndex
from graphweft.operators.views import (
    charts,
    events,
    lookups,
    reach,
    replay,
    similarity,
    walks,
)
from graphweft.operators.views import recommend as coviews
from graphweft.operators.views.events import (
    USER_OBJECT_KEY,
    VIEW_KEY,
    distinct_user_objects,
)
from graphweft.operators.views.graph import ViewGraph, filter_vertices, view_edges
from graphweft.operators.views.model import NeighbourModel, evaluate_hit_rates
from graphweft.operators.views.traversal import Hop, incident_edges, two_hop_counts
from graphweft.plans.frames import aggregate, run_concurrently, with_match_flag
from graphweft.plans.scratch import materialize, new_scratch_path
from graphweft.sources.stored import StoredTable
from graphweft.sources.tables import read_table

# Boundary between the first and second loads, also used for the train/test split.
CUTOFF = datetime(2024, 3, 31, tzinfo=UTC)


def view_graph_load(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    store_path: str | None = None,
) -> DataFrame:
    """Merge the batches before and after `cutoff` into a stored graph and return its edges."""
    store = GraphStore(spark, store_path or new_scratch_path(spark, "graph"))
    for batch in _split_loads_at_cutoff(spark, data_dir, cutoff):
        store.merge(*batch)
    return store.read().edges.select("src", "dst", "edge_label", "view_date")


def stored_graph_answers(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Answer all kinds of read request using only the stored graph.

    The graph is loaded first unless it already exists at `store_path`.
    """
    store = GraphStore(spark, store_path or new_scratch_path(spark, "graph"))
    if not all(
        StoredTable.exists(spark, table.path) for table in (store.views, store.status)
    ):
        store.merge(_read_events(spark, data_dir), _read_commands(spark, data_dir))
    return graph_answers.answer_requests(
        store, read_table(spark, data_dir, "graph_requests")
    )


def indexed_date_answers(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    store_path: str | None = None,
) -> DataFrame:
    """Refresh the viewer bitmap index after each of two loads, then answer the date-list requests.

    The counts and rankings have the same schema as `stored_graph_answers` and are computed without scanning views.
    """
    store = GraphStore(spark, store_path or new_scratch_path(spark, "graph"))
    for batch in _split_loads_at_cutoff(spark, data_dir, cutoff):
        store.merge(*batch)
        ViewerIndex(store).refresh()
    requests = lookups.filter_by_kind(
        read_table(spark, data_dir, "graph_requests"), "count_by_dates", "most_viewed"
    )
    return graph_answers.answer_requests(store, requests)


def upsert_vertices(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    store_path: str | None = None,
) -> DataFrame:
    """Upsert the vertices of two loads; `is_new` flags those inserted by the second load.

    Use `filter_vertices` to query the stored table by uid, label or property.
    """
    store = GraphStore(spark, store_path or new_scratch_path(spark, "graph"))
    first, second = (
        ViewGraph.from_events(*batch)
        for batch in _split_loads_at_cutoff(spark, data_dir, cutoff)
    )
    store.add_vertices(first.vertices)
    existing_vertices = store.vertices.read()
    store.add_vertices(second.vertices)
    flagged = with_match_flag(
        store.vertices.read(), existing_vertices, ["label", "uid"], "existed"
    )
    return flagged.selectExpr("label", "uid", "entity_id", "NOT existed AS is_new")


def visible_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known objects that aren't soft-deleted after applying all commands."""
    return events.visible_objects(
        _views(spark, data_dir), _read_commands(spark, data_dir)
    )


def clear_label(
    spark: SparkSession,
    data_dir: str,
    label: str = "course",
    store_path: str | None = None,
) -> DataFrame:
    """Store the graph without the objects of `label` and return the remaining vertices."""
    graph = ViewGraph.from_events(
        _read_events(spark, data_dir), _read_commands(spark, data_dir)
    )
    store = GraphStore(spark, store_path or new_scratch_path(spark, "graph"))
    return store.write(graph.without_label(label)).vertex_degrees()


def is_hidden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the requests that ask whether an object is soft-deleted."""
    return lookups.is_hidden(
        _read_requests(spark, data_dir, "is_hidden"), _hidden(spark, data_dir)
    )


def is_viewed_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the requests that ask whether a user ever viewed an object."""
    requests = _read_requests(spark, data_dir, "is_viewed")
    return lookups.is_viewed_by_user(requests, _views(spark, data_dir))


def viewed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the requests for the visible objects of a label that a user has viewed."""
    requests = _read_requests(spark, data_dir, "viewed_by")
    return lookups.viewed_by(
        requests, _views(spark, data_dir), _hidden(spark, data_dir)
    )


def count_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the requests for an object's distinct viewer count."""
    return lookups.count_viewers(
        _read_requests(spark, data_dir, "count_views"), _views(spark, data_dir)
    )


def count_viewers_by_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the requests for an object's distinct viewer count over a list of dates."""
    requests = _read_requests(spark, data_dir, "count_by_dates")
    return lookups.count_viewers_by_dates(requests, _views(spark, data_dir))


def count_viewers_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the requests for an object's distinct viewer count in the week of the request."""
    requests = _read_requests(spark, data_dir, "count_week")
    return lookups.count_viewers_week(requests, _views(spark, data_dir))


def view_edges_on_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-date breakdown of the view edges for each `count_by_dates` request."""
    requests = _read_requests(spark, data_dir, "count_by_dates")
    return lookups.view_edges_on_dates(requests, _views(spark, data_dir))


def most_viewed_by_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the requests for the visible objects with the most viewers on the given dates."""
    requests = _read_requests(spark, data_dir, "most_viewed")
    visible = visible_objects(spark, data_dir)
    return charts.most_viewed_by_dates(requests, _views(spark, data_dir), visible)


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay point lookups as of each request's timestamp to audit the live service."""
    requests = read_table(spark, data_dir, "graph_requests")
    commands = events.valid_commands(_read_commands(spark, data_dir))
    return replay.replay_requests(requests, _views(spark, data_dir), commands)


def daily_viewers_local(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Count each object's daily and first-time viewers, using dates in the site's time zone."""
    return reach.daily_viewers(events.valid_views(_read_events(spark, data_dir), zone))


def rolling_viewers(spark: SparkSession, data_dir: str, n_days: int = 7) -> DataFrame:
    """Count each object's distinct viewers over a trailing `n_days` window, for every date it was viewed."""
    return reach.rolling_viewers(_views(spark, data_dir), n_days)


def weekly_top_objects(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` visible objects by viewers per label and week, with the previous week's rank."""
    return charts.weekly_top_objects(
        _views(spark, data_dir), _hidden(spark, data_dir), k
    )


def approx_viewer_rollup(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Store daily sketches of each object's viewers and roll them up into weekly and total estimates."""
    sketches = reach.daily_sketches(_views(spark, data_dir))
    stored_sketches = StoredTable.save(
        sketches, store_path or new_scratch_path(spark, "sketches")
    )
    return reach.roll_up_sketches(stored_sketches)


def graph_neighbors(
    spark: SparkSession,
    data_dir: str,
    first: Hop = Hop("in", VIEW_EDGE),
    second: Hop = Hop("out", VIEW_EDGE),
) -> DataFrame:
    """Count the two-hop paths from every object, by default object -> viewer -> object."""
    edges = view_edges(_views(spark, data_dir).select(*VIEW_KEY).distinct())
    if {first.edge_label, second.edge_label} != {VIEW_EDGE}:
        edges = ViewGraph.from_events(
            _read_events(spark, data_dir), _read_commands(spark, data_dir)
        ).edges
    return two_hop_counts(edges, first, second).toDF(
        "object_label", "object_id", "end_label", "n_paths", "n_users", "n_objects"
    )


def graph_incident_edges(
    spark: SparkSession,
    data_dir: str,
    label: str = "job",
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Traverse the incoming view edges from each object of `label` to its viewers, optionally filtered by `dates`."""
    graph = ViewGraph.from_events(
        _read_events(spark, data_dir), _read_commands(spark, data_dir)
    )
    objects = filter_vertices(graph.vertices, label=label)
    start_vertices = objects.select(
        col("label").alias("object_label"), entity_id().alias("object_id")
    )
    edges = view_edges(
        graph.views if dates is None else events.filter_by_dates(graph.views, dates)
    )
    incoming_edges = incident_edges(
        start_vertices, edges, Hop("in", VIEW_EDGE), "object", "user"
    )
    return incoming_edges.select("object_id", "view_date", "user_id")


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected view events by received date, label and reason, as a data quality check."""
    rejected = events.invalid_views(_read_events(spark, data_dir))
    rejected_with_date = rejected.withColumn(
        "received_date", timestamp_to_date("received_at")
    )
    group_keys = ["received_date", "object_label", "reason"]
    return aggregate(
        rejected_with_date, group_keys, "count(DISTINCT event_id) AS n_events"
    )


def view_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewed object's connected component in the user-object graph."""
    return walks.object_components(_load_audience(spark, data_dir))


def coview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared viewers of each pair of objects with the same label."""
    return coviews.coview_counts(_load_audience(spark, data_dir))


def approx_similar_objects(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of objects with nearly the same audience, such as duplicate postings."""
    return similarity.find_similar_objects(_load_audience(spark, data_dir), threshold)


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the "people who viewed this also viewed" requests, with exclusions and pagination."""
    requests = _read_requests(spark, data_dir, "recommend")
    return answer_requests(requests, _views(spark, data_dir), _hidden(spark, data_dir))


def recommend_all(
    spark: SparkSession, data_dir: str, k: int = 10, store_path: str | None = None
) -> DataFrame:
    """Compute and store the first page of recommendations for every object."""
    table = RecommendationTable(
        spark, store_path or new_scratch_path(spark, "pages"), k
    )
    return table.build(
        *materialize_inputs(_views(spark, data_dir), _hidden(spark, data_dir))
    )


def recommend_for_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each user's top `k` recommendations, aggregated from those of the objects they viewed."""
    audience, hidden = materialize_inputs(
        _views(spark, data_dir), _hidden(spark, data_dir)
    )
    return coviews.recommend_for_users(
        audience, coviews.recommend_all(audience, hidden), k
    )


def recommend_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    store_path: str | None = None,
) -> DataFrame:
    """Store recommendations as of `cutoff`, refresh them incrementally with later data, and return the changes."""
    commands = _read_commands(spark, data_dir)
    audience, hidden_before, hidden = run_concurrently(
        spark,
        lambda: materialize(
            aggregate(
                _views(spark, data_dir), USER_OBJECT_KEY, "min(received_at) AS since"
            )
        ),
        lambda: materialize(
            events.hidden_objects(commands.where(col("issued_at") < cutoff))
        ),
        lambda: materialize(events.hidden_objects(commands)),
    )
    is_before_cutoff = col("since") < cutoff
    table = RecommendationTable(spark, store_path or new_scratch_path(spark, "pages"))
    table.build(audience.where(is_before_cutoff), hidden_before)
    return table.refresh(
        audience, audience.where(~is_before_cutoff), hidden_before, hidden
    )


def recommend_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute the hit rate of recommendations built before `cutoff` against each user's later views."""
    return coviews.backtest(_views(spark, data_dir), int(cutoff.timestamp()))


def random_walk_recommend(
    spark: SparkSession, data_dir: str, seed_ids: Mapping[str, int] | None = None
) -> DataFrame:
    """Score objects by random walk with restart, seeded by default with each label's most viewed object."""
    return walks.random_walk_scores(
        _load_audience(spark, data_dir), _hidden(spark, data_dir), seed_ids
    )


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    label: str = "job",
    cutoff: datetime = CUTOFF,
    store_path: str | None = None,
    n_neighbours: int = 20,
) -> DataFrame:
    """Train and save a personalized recommender on views before `cutoff`, and return the top ten objects per user.

    All views are counted, and the model keeps each object's `n_neighbours` most co-viewed neighbours.
    Hit rates on the later views, for both the model and a popularity baseline, are saved to the `hit_rates` table.
    """
    path = store_path or new_scratch_path(spark, "recommender")
    views = _views(spark, data_dir).where(col("object_label") == label)
    is_before_cutoff = col("view_ts") < int(cutoff.timestamp())
    training, hidden = materialize_inputs(
        views.where(is_before_cutoff), _hidden(spark, data_dir)
    )

    NeighbourModel.fit(training, hidden, n_neighbours).save(f"{path}/model")
    model = NeighbourModel.load(spark, f"{path}/model")
    recommendations = StoredTable.save(model.recommend(training), f"{path}/lists")
    StoredTable.save(
        evaluate_hit_rates(
            model, training, views.where(~is_before_cutoff), recommendations
        ),
        f"{path}/hit_rates",
    )
    return recommendations.select("user_id", "rank", "object_id", "score")


def recommender_hit_rates(
    spark: SparkSession, data_dir: str, label: str = "job"
) -> DataFrame:
    """Return the held-out hit rates of the trained recommender and the popularity baseline."""
    path = new_scratch_path(spark, "recommender")
    learned_recommendations(spark, data_dir, label, store_path=path)
    return StoredTable.load(spark, f"{path}/hit_rates")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_events")


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.valid_views(_read_events(spark, data_dir))


def _load_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(distinct_user_objects(_views(spark, data_dir)))


def _read_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_commands")


def _hidden(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.hidden_objects(_read_commands(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return lookups.filter_by_kind(read_table(spark, data_dir, "graph_requests"), kind)


def _split_loads_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> list[tuple[DataFrame, DataFrame]]:
    """Split the input by arrival time into two (events, commands) batches: before `cutoff`, and at or after it."""
    view_events = _read_events(spark, data_dir)
    commands = _read_commands(spark, data_dir)
    view_before_cutoff = col("received_at") < cutoff
    command_before_cutoff = col("issued_at") < cutoff
    return [
        (view_events.where(view_before_cutoff), commands.where(command_before_cutoff)),
        (
            view_events.where(~view_before_cutoff),
            commands.where(~command_before_cutoff),
        ),
    ]
