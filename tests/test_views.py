"""Tests for view queries without a reference SQL equivalent, and for the stored graph and recommendation tables."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from graphweft.functions.calendar import week_dates
from graphweft.functions.uids import entity_id
from graphweft.jobs import graph_answers
from graphweft.jobs.recommendations import RecommendationTable, answer_request
from graphweft.jobs.view_graph import GraphStore
from graphweft.operators.views import bitmaps, recommend
from graphweft.operators.views.graph import ViewGraph, filter_vertices
from graphweft.operators.views.lookups import count_viewers_week
from graphweft.operators.views.traversal import Hop, neighbors, two_hop_counts
from graphweft.plans import pairs
from graphweft.plans.scratch import materialize
from graphweft.queries import views, views_sql
from graphweft.sources.stored import StoredTable
from graphweft.sources.tables import SCHEMAS, read_table
from tests import odd_rows
from tests.brute_force.ontology import find_reachable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    plan_text,
    rows,
    count_scanned_rows,
    run_sql,
    settings,
    table,
)

LINKS_SCHEMA = "object_label STRING, user_id BIGINT, object_id BIGINT"
OBJECTS_SCHEMA = "object_label STRING, object_id BIGINT"


def select(data_dir, sql):
    return rows(run_sql(data_dir, f"WITH {views_sql.COMMON_CTES} {sql}"))


@pytest.fixture(scope="module")
def odd_batch(spark):
    table_names = ("view_events", "object_commands")
    return tuple(
        table(spark, SCHEMAS[name], odd_rows.TABLES[name]()) for name in table_names
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (views.recommend, views_sql.REQUESTED_PAGES),
        (views.recommend_all, views_sql.FIRST_PAGES),
        (views.graph_neighbors, views_sql.TWO_HOP_COUNTS),
        (views.most_viewed_by_dates, views_sql.MOST_VIEWED_BY_DATES),
        (views.count_viewers_by_dates, views_sql.VIEWER_COUNTS_BY_DATES),
    ],
    ids=[
        "recommend",
        "recommend_all",
        "graph_neighbors",
        "most_viewed",
        "count_by_dates",
    ],
)
def test_results_match_sql_with_low_skew_thresholds(
    spark, data_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(pairs, "TILE_SIDE", 4)
    monkeypatch.setattr(bitmaps, "VIEWS_PER_BUCKET", 4)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def make_hot_object_data(spark, n_users):
    """Return views of a single object, a request for every subset of five days, and the expected viewer counts.

    User n views the object on the days whose bits are set in n % 32.
    """
    days_expr = "transform(filter(sequence(0, 4), day -> getbit(id, day) = 1), day -> date_from_unix_date(day))"
    object_cols = ["'job' AS object_label", "1L AS object_id"]
    views_df = spark.range(n_users).selectExpr(
        *object_cols, "xxhash64(id) AS user_id", f"explode({days_expr}) AS view_date"
    )
    expected = [
        (day_mask, sum(bool(n & day_mask) for n in range(n_users)))
        for day_mask in range(32)
    ]
    return (
        materialize(views_df),
        materialize(
            spark.range(32).selectExpr(*object_cols, "id", f"{days_expr} AS days")
        ),
        expected,
    )


def test_hot_object_requests_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "VIEWS_PER_BUCKET", 200)
    views_df, requests, expected = make_hot_object_data(spark, 4000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index = bitmaps.ViewerBitmaps.of(views_df)
        counts = index.count_per_bucket(requests, ["id"])
        assert "Exchange" not in plan_text(counts).partition("Join")[0]
        partition_sizes = [
            n for _, n in rows(counts.groupBy(spark_partition_id()).count())
        ]
        assert_rows(index.count(requests, ["id"]).select("id", "n_viewers"), expected)
    assert (
        sum(partition_sizes) == 32 * 50
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
    assert (
        index.buckets.selectExpr("inline(map_values(daily))")
        .where("size(bitmap) > 2")
        .isEmpty()
    )


def test_multiword_bitmaps_support_arbitrary_user_ids(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "VIEWS_PER_BUCKET", 10**9)
    views_df, requests, expected = make_hot_object_data(spark, 50_000)
    index = bitmaps.ViewerBitmaps.of(views_df)
    assert index.buckets.count() == 1
    assert_rows(index.count(requests, ["id"]).select("id", "n_viewers"), expected)


def test_large_page_offset_preserves_window_group_limit_for_other_seeds(
    spark, data_dir
):
    assert "WindowGroupLimit" in plan_text(views.recommend(spark, data_dir))


def test_connected_components_match_brute_force(spark, data_dir):
    adjacency = defaultdict(set)
    for label, object_id, user in select(data_dir, "FROM audience"):
        adjacency[label, object_id].add(user)
        adjacency[user].add((label, object_id))
    expected = []
    for node in filter(lambda node: isinstance(node, tuple), adjacency):
        component = find_reachable(node, adjacency.get)
        users = [member for member in component if isinstance(member, int)]
        expected.append((*node, min(users), len(users), len(component) - len(users)))
    assert_rows(views.view_graph_components(spark, data_dir), expected)


def test_random_walk_matches_power_iteration(spark, data_dir):
    audience, hidden = select(data_dir, "FROM audience"), select(
        data_dir, "FROM hidden"
    )
    seed_overrides, expected = {"path": 30}, {}
    for label in {row[0] for row in audience}:
        links = [row[1:] for row in audience if row[0] == label]
        object_degree, user_degree = (Counter(ids) for ids in zip(*links))
        seed = seed_overrides.get(
            label, min(object_degree, key=lambda o: (-object_degree[o], o))
        )
        scores = Counter({seed: 1.0})
        for _ in range(10):
            user_scores = Counter()
            next_scores = Counter({seed: 0.15})
            for o, user in links:
                user_scores[user] += scores[o] / object_degree[o]
            for o, user in links:
                next_scores[o] += 0.85 * user_scores[user] / user_degree[user]
            scores = next_scores
        recommended = [
            o
            for o in scores
            if scores[o] > 0 and o != seed and (label, o) not in hidden
        ]
        expected |= {(label, o, seed): scores[o] for o in recommended}
    actual = views.random_walk_recommend(spark, data_dir, seed_overrides).collect()
    assert {row[:3]: row.score for row in actual} == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_sketch_estimates_are_within_error_bounds(spark, samples):
    data_dir = str(samples / "sf0.1")
    sql = """SELECT object_label, object_id, period, count(DISTINCT user_id) FROM (
        SELECT *, unnest(['all', (view_date - dayofweek(view_date)::INT)::VARCHAR]) AS period FROM edges
    ) GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in select(data_dir, sql)}
    estimates = rows(views.approx_viewer_rollup(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    errors = [(abs(row[3] - exact[row[:3]]), exact[row[:3]]) for row in estimates]
    assert all(error <= max(0.2 * n, 3) for error, n in errors)
    assert sum(error <= max(0.05 * n, 1) for error, n in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("label", ["job", "kit"])
def test_model_recommendations_are_complete_and_beat_popularity_baseline(
    spark, data_dir, samples, tmp_path, label
):
    """The edge-case label "kit" has fewer than ten candidates; "job" has enough data for a holdout evaluation."""
    input_dir = str(samples / "sf0.01") if label == "job" else data_dir
    train = defaultdict(set)
    holdout = defaultdict(set)
    sql = (
        f"SELECT user_id, object_id, view_ts FROM views WHERE object_label = '{label}'"
    )
    for user, object_id, view_ts in select(input_dir, sql):
        (train if view_ts < odd_rows.SUNDAY_TS else holdout)[user].add(object_id)
    hidden = {
        object_id
        for object_label, object_id in select(input_dir, "FROM hidden")
        if object_label == label
    }
    popularity = Counter(o for seen in train.values() for o in seen - hidden)
    popularity_ranking = sorted(popularity, key=lambda o: (-popularity[o], o))

    recs_df = views.learned_recommendations(
        spark, input_dir, label, store_path=str(tmp_path)
    )
    recs_by_user = defaultdict(list)
    for row in sorted(recs_df.collect()):
        recs_by_user[row.user_id].append(row)
    assert set(recs_by_user) <= set(train)

    hits = []
    for user, seen in train.items():
        candidates = [o for o in popularity_ranking if o not in seen]
        rec_ids = {row.object_id for row in recs_by_user[user]}
        scores = [row.score for row in recs_by_user[user]]
        assert [row.rank for row in recs_by_user[user]] == list(
            range(1, len(rec_ids) + 1)
        )
        assert len(rec_ids) == min(10, len(candidates)) and rec_ids <= set(candidates)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        if targets := holdout[user].intersection(candidates):
            hits.append(
                (bool(targets & rec_ids), bool(targets.intersection(candidates[:10])))
            )

    model_hits, baseline_hits = (
        sum(user_hits[i] for user_hits in hits) for i in (0, 1)
    )
    metrics_df = StoredTable.load(spark, f"{tmp_path}/hit_rates").drop("hit_rate")
    assert_rows(
        metrics_df,
        [("model", len(hits), model_hits), ("popularity", len(hits), baseline_hits)],
    )
    if label == "job":
        assert len(hits) >= 500 and model_hits > 1.5 * baseline_hits


def test_graph_store_merge_is_order_independent_and_idempotent(
    spark, odd_batch, tmp_path
):
    view_events, commands = odd_batch
    store = GraphStore(spark, str(tmp_path))
    for batch_id in (1, 0, 1):
        store.merge(
            view_events.where(f"pmod(event_id, 2) = {batch_id}"),
            commands.where(f"pmod(command_id, 2) = {batch_id}"),
        )
    actual = store.read()
    expected = ViewGraph.from_events(view_events, commands)
    assert_rows(actual.edges, rows(expected.edges))
    assert_rows(actual.vertices, rows(expected.vertices))
    assert_rows(
        store.read_audience(),
        rows(expected.views.select(*store.audience.columns).distinct()),
    )
    visible = actual.visible.where("object_label = 'kit'").select("object_id")
    assert_rows(visible, [(1,), (-3,), (8,), (2**62,)])
    assert_rows(
        store.rejected_views.read().groupBy("reason").count(),
        [
            ("time_out_of_range", 3),
            ("missing_user", 1),
            ("missing_object", 1),
            ("missing_time", 1),
        ],
    )
    assert_rows(
        store.rejected_commands.read().select("command_id", "reason"),
        [(-5, "unknown_command"), (-10, "missing_object"), (-11, "unknown_command")],
    )


def test_date_requests_prune_week_partitions_and_are_read_only(
    spark, odd_batch, tmp_path
):
    store = GraphStore(spark, str(tmp_path))
    store.merge(*odd_batch)
    viewed_objects = graph_answers.answer_request(store, "viewed_by", "kit", user_id=-1)
    assert rows(viewed_objects) == [(1, -3, None), (2, 2**62, None)]
    # Corrupt all week partitions but one, so that a query fails unless it prunes them.
    for part_file in tmp_path.glob("view_edges/*/week_start=*/*.parquet"):
        if part_file.parent.name != "week_start=2024-03-31":
            part_file.write_bytes(b"spoilt")
    files_before = set(tmp_path.rglob("*"))

    def run_request(kind, **params):
        return rows(graph_answers.answer_request(store, kind, "kit", **params))

    assert run_request(
        "count_by_dates", object_id=1, dates=["2024-03-31", "2024-04-02"]
    ) == [(0, None, 2)]
    assert run_request(
        "count_week", object_id=1, asked_at=datetime(2024, 4, 6, 23, tzinfo=UTC)
    ) == [(0, None, 2)]
    assert run_request("most_viewed", dates=["2024-03-31"], page_size=3) == [
        (1, 1, 2),
        (2, 2**62, 1),
        (3, -3, 0),
    ]
    assert run_request("is_hidden", object_id=2) == [(0, None, 1)]
    assert set(tmp_path.rglob("*")) == files_before


def test_point_lookup_scans_small_fraction_of_store(
    spark, samples, tmp_path, monkeypatch
):
    data_dir = str(samples / "sf0.1")
    store = GraphStore(spark, str(tmp_path))
    store.merge(read_table(spark, data_dir, "view_events"))
    links = select(
        data_dir,
        "SELECT object_id, user_id FROM audience WHERE object_label = 'job' ORDER BY ALL",
    )
    (object_id, user_id), original_narrowed, scans = (
        links[-1],
        graph_answers.narrowed,
        [],
    )
    monkeypatch.setattr(
        graph_answers,
        "narrowed",
        lambda *args: scans.append(original_narrowed(*args)) or scans[-1],
    )

    def run_request(kind, **params):
        return rows(graph_answers.answer_request(store, kind, "job", **params))

    assert run_request("count_views", object_id=object_id) == [
        (0, None, sum(o == object_id for o, _ in links))
    ]
    assert run_request("is_viewed", object_id=object_id, user_id=user_id) == [
        (0, None, 1)
    ]
    assert [row[1] for row in run_request("viewed_by", user_id=user_id)] == [
        o for o, user in links if user == user_id
    ]
    scan_fractions = [
        count_scanned_rows(scan) / store.views.read().count() for scan in scans
    ]
    assert (
        len(scan_fractions) == 3
        and 0 < min(scan_fractions)
        and max(scan_fractions) < 0.1
    )


def test_vertex_filtering_and_traversal(odd_batch):
    graph = ViewGraph.from_events(*odd_batch)
    assert_rows(
        graph.vertices.select(entity_id()), rows(graph.vertices.select("entity_id"))
    )
    assert_rows(
        filter_vertices(graph.vertices, label="Kit", entity_id=1), [("Kit", "Kit1", 1)]
    )

    start_df = filter_vertices(graph.vertices, ["User_1", "unknown"]).select(
        "label", "entity_id"
    )
    is_recent = col("view_date") > date(2024, 1, 1)
    neighbors_df = neighbors(
        start_df.toDF("u_label", "u_id"),
        graph.edges,
        Hop("out", "view"),
        "u",
        "o",
        is_recent,
    )
    assert_rows(
        neighbors_df.select("u_id", "o_label", "o_id"),
        [(1, "kit", 1), (1, "kit", 1), (1, "Kit", 1)],
    )

    status_counts = two_hop_counts(
        graph.edges, Hop("out", "view"), Hop("out", "deleted")
    )
    assert_rows(
        status_counts, [("User", user, "Status", 1, 1, 1) for user in (1, 2, 3)]
    )
    with pytest.raises(ValueError):
        Hop("both", "view")


def test_incident_edges_are_filtered_by_date(spark, data_dir):
    days = [date(1970, 1, 1), date(2025, 5, 5), date(1970, 1, 1)]
    edges = views.graph_incident_edges(spark, data_dir, "kit", days)
    assert_rows(edges, [(2, days[0], 1), (-3, days[1], -1)])
    assert_rows(views.graph_incident_edges(spark, data_dir, "kit", []), [])


@pytest.mark.parametrize("threshold", [0.2, 1 / 3, 1.0])
def test_similar_objects_match_sql_at_custom_thresholds(spark, data_dir, threshold):
    sql = views_sql.SIMILAR_OBJECTS.replace(">= 0.5", f">= {threshold}::DOUBLE")
    assert_rows(
        views.approx_similar_objects(spark, data_dir, threshold),
        rows(run_sql(data_dir, sql)),
    )


def test_week_runs_from_sunday_to_saturday(spark):
    days = table(spark, "day DATE", [(date(2024, 3, 24),), (date(2024, 3, 30),)])
    assert_rows(
        days.select(week_dates("day")),
        [([date(2024, 3, 24 + n) for n in range(7)],)] * 2,
    )


def test_day_and_week_boundaries_use_configured_time_zone(spark, odd_batch, tmp_path):
    """An hour before midnight UTC, the new week has already begun in Berlin."""
    store = GraphStore(spark, str(tmp_path), zone="Europe/Berlin")
    store.merge(odd_batch[0])
    request_rows = [(1, "kit", 1, odd_rows.at(odd_rows.SUNDAY_TS - odd_rows.HOUR))]
    requests = table(
        spark, f"request_id BIGINT, {OBJECTS_SCHEMA}, asked_at TIMESTAMP", request_rows
    )
    counts = count_viewers_week(requests, store.read().views, store.zone)
    assert_rows(counts, [(1, date(2024, 3, 31), date(2024, 4, 6), 3)])


def test_recommendation_request_applies_pagination_and_exclusions(spark):
    links = table(
        spark,
        LINKS_SCHEMA,
        [("job", user, o) for user in range(1, 6) for o in range(user + 1)],
    )
    hidden = table(spark, OBJECTS_SCHEMA, [("job", 0), ("job", 2)])
    page = answer_request(
        links, hidden, "job", 0, page_start=1, page_size=5, exclude_ids=[3]
    )
    assert rows(page) == [(2, 4, 2), (3, 5, 1)]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    old_links = [
        ("job", 1, 1),
        ("job", 1, 2),
        ("job", 2, 3),
        ("job", 2, 4),
        ("job", 3, 8),
        ("job", 3, 9),
    ]
    new_links = [("job", 1, 5), ("job", 4, 1), ("job", 4, 2)]
    audience = table(spark, LINKS_SCHEMA, old_links + new_links)
    delta_df = table(spark, LINKS_SCHEMA, new_links)
    hidden_before, hidden = (table(spark, OBJECTS_SCHEMA, [("job", o)]) for o in (3, 4))

    rec_table = RecommendationTable(spark, str(tmp_path))
    rec_table.build(table(spark, LINKS_SCHEMA, old_links), hidden_before)
    before, after = recommend.recompute_affected_pages(
        rec_table.pages.read(), audience, delta_df, hidden_before, hidden
    )
    assert_rows(
        before.unionByName(after).select("seed_id").distinct(),
        [(seed,) for seed in range(1, 6)],
    )

    rec_table.refresh(audience, delta_df, hidden_before, hidden)
    assert_rows(rec_table.refresh(audience, delta_df, hidden_before, hidden), [])
    assert_rows(rec_table.pages.read(), rows(recommend.recommend_all(audience, hidden)))


def test_links_of_reranked_seeds_are_not_shuffled_by_viewer(
    spark, tmp_path, monkeypatch
):
    old_links = [("job", user, 0) for user in range(100)] + [
        ("job", 1, 1),
        ("job", 2, 2),
    ]
    new_links = [("job", 100, 0)]
    audience = table(spark, LINKS_SCHEMA, old_links + new_links)
    hidden = table(spark, OBJECTS_SCHEMA, [])
    rec_table = RecommendationTable(spark, str(tmp_path))
    rec_table.build(table(spark, LINKS_SCHEMA, old_links), hidden)
    join_calls = []
    original_join = recommend.skew_join

    monkeypatch.setattr(
        recommend,
        "skew_join",
        lambda *args: join_calls.append(args) or original_join(*args),
    )
    rec_table.refresh(audience, table(spark, LINKS_SCHEMA, new_links), hidden, hidden)
    assert [
        links.count()
        for links, _, join_keys, *_ in join_calls
        if join_keys == recommend.VIEWER_KEY
    ] == [2]
    assert_rows(rec_table.pages.read(), rows(recommend.recommend_all(audience, hidden)))


def test_single_new_crawler_view_reranks_only_one_seed(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    old_links = [
        ("job", user, o)
        for user in range(60)
        for o in rng.sample(range(50), 4 if user else 49)
    ]
    new_links = [("job", 0, o) for o in range(50) if ("job", 0, o) not in old_links]
    audience = table(spark, LINKS_SCHEMA, old_links + new_links)
    hidden = table(spark, OBJECTS_SCHEMA, [])
    rec_table = RecommendationTable(spark, str(tmp_path), page_size=3)
    rec_table.build(table(spark, LINKS_SCHEMA, old_links), hidden)
    expected = rows(recommend.recommend_all(audience, hidden, 3))
    original_recommend = recommend.recommend_all
    reranked_seeds = []

    monkeypatch.setattr(
        recommend,
        "recommend_all",
        lambda *args: reranked_seeds.extend(rows(args[-1]))
        or original_recommend(*args),
    )
    assert (
        len(
            {
                row[1]
                for row in rows(
                    rec_table.refresh(
                        audience, table(spark, LINKS_SCHEMA, new_links), hidden, hidden
                    )
                )
            }
        )
        > 1
    )
    assert reranked_seeds == [(new_links[0][2], "job")]
    assert_rows(rec_table.pages.read(), expected)
