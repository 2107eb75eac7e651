"""Test the shared query plans against plain Python, with thresholds lowered to cover every code path."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from graphweft.plans import hub_tiles, pairs, ranking, scratch
from graphweft.plans.caching import computed_once
from graphweft.plans.components import connected_components
from graphweft.plans.frames import run_concurrently, with_group_total
from graphweft.plans.paths import find_reachable_nodes, shortest_paths
from graphweft.session import CHECKPOINT_DIR_KEY
from tests.brute_force.ontology import find_reachable
from tests.support import (
    assert_rows,
    executed_plan,
    record_calls,
    rows,
    settings,
    table,
)


@pytest.mark.parametrize(
    "native_limit, max_finalists",
    [(1000, 10**6), (2, 10**6), (2, 5)],
    ids=["native", "salted", "ranged"],
)
def test_top_k(spark, monkeypatch, native_limit, max_finalists):
    monkeypatch.setattr(ranking, "NATIVE_LIMIT", native_limit)
    monkeypatch.setattr(ranking, "MAX_FINALISTS", max_finalists)
    rng = random.Random(1)
    groups = [("hot", 7)] * 300 + [("small", 9)] * 3 + [(None, 2)] * 20
    data = [(*group, rng.randrange(5), row_id) for row_id, group in enumerate(groups)]
    sorted_rows = sorted(data, key=lambda row: (str(row[0]), -row[2], row[3]))
    expected = [
        (*row, rank)
        for _, members in groupby(sorted_rows, key=lambda row: row[0])
        for rank, row in enumerate(members, 1)
        if rank <= row[1]
    ]
    scores = table(spark, "g STRING, depth INT, score INT, id INT", data)
    assert_rows(
        ranking.top_k(scores, ["g"], [desc("score"), "id"], 9, "depth"), expected
    )


def test_running_aggregates_carry_across_range_partitions(spark):
    rng = random.Random(2)
    data = [
        (g, t, rng.randrange(3), rng.choice([None, t % 17]))
        for g in (1, None)
        for t in range(150)
    ]
    expected = []
    for g, t, *_ in data:
        window_rows = [row for row in data if row[0] == g and row[1] <= t]
        peak = max((row[3] for row in window_rows if row[3] is not None), default=None)
        expected.append((g, t, sum(row[2] for row in window_rows), peak))
    events = table(spark, "g INT, t INT, n INT, peak INT", data)
    assert_rows(
        ranking.with_running_aggregates(
            events, ["g"], ["t"], sums=["n"], maxima=["peak"]
        ),
        expected,
    )


def shortest_distances(edges, sources):
    distances = []
    for source in sources:
        visited, frontier, distance = set(), {source}, 0
        while frontier := {b for a, b in edges if a in frontier} - visited:
            distance += 1
            visited |= frontier
            distances += [(source, node, distance) for node in frontier]
    return distances


@pytest.mark.parametrize("sources", [None, [0, 0, 45, 999]], ids=["all", "seeded"])
def test_shortest_paths_on_a_long_chain_with_cycles_and_diamonds(spark, sources):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(40)] * 2 + [(7, 7), (30, 12)]
    edges += [(rng.randrange(40, 60), rng.randrange(40, 60)) for _ in range(35)]
    sources_df = sources and table(spark, "src INT", [(source,) for source in sources])
    paths_df = shortest_paths(
        table(spark, "src INT, dst INT", [*edges, (None, 1)]), sources_df
    )
    assert_rows(paths_df, shortest_distances(edges, set(sources or range(60))))


def test_shortest_paths_on_merging_and_cyclic_chains(spark):
    edges = [(n, n + 1) for n in range(36)] + [
        (100, 20),
        (200, 201),
        (201, 202),
        (202, 201),
        (300, 300),
    ]
    sources = [0, 30, 100, 200, 300]
    sources_df = table(spark, "src INT", [(source,) for source in sources])
    paths_df = shortest_paths(
        table(spark, "src INT, dst INT", edges), sources_df, chains=True
    )
    assert_rows(paths_df, shortest_distances(edges, sources))


def test_reachable_nodes_include_sources_without_edges(spark):
    edges = table(
        spark, "src STRING, dst STRING", [("a", "b"), ("b", "a"), ("", "c"), ("d", "a")]
    )
    sources_df = table(spark, "node STRING", [("a",), ("z",)])
    assert_rows(find_reachable_nodes(edges, sources_df), [("a",), ("b",), ("z",)])


def test_connected_components(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = defaultdict(set)
    for node, component in rows(
        connected_components(table(spark, "a BIGINT, b BIGINT", edges))
    ):
        components[component].add(node)
    expected = {
        frozenset(find_reachable(a, neighbours.get)) for a, b in edges if a != b
    }
    assert set(map(frozenset, components.values())) == expected


@pytest.fixture
def links(monkeypatch):
    """Return (key, id) rows with twenty high-degree keys, of which nine become hubs and the rest are tiled."""
    monkeypatch.setattr(pairs, "TILE_SIDE", 6)
    monkeypatch.setattr(pairs, "_IN_MEMORY", 2)
    monkeypatch.setattr(hub_tiles, "_ROWS_AT_ONCE", 5)
    monkeypatch.setattr(hub_tiles, "_WORD_BITS", 4)
    rng = random.Random(5)
    sizes = [45, 30, 20, 15, 12] + [9] * 15 + [3] * 40
    return [
        (key, member)
        for key, size in enumerate(sizes)
        for member in rng.sample(range(60), size)
    ]


def count_shared_keys(links):
    return Counter(
        (a, b)
        for left_key, a in links
        for right_key, b in links
        if left_key == right_key
    )


def test_tiling_emits_each_pair_once(spark, links):
    members = {
        key: sorted(member for k, member in links if k == key) for key, _ in links
    }
    expected = [
        (key, *pair) for key in members for pair in combinations(members[key], 2)
    ]
    assert_rows(
        pairs.unordered_pairs(table(spark, "k INT, m INT", links), ["k"], "m"), expected
    )


def test_best_partners_are_exact_with_hubs(spark, links):
    left = table(spark, "k INT, a INT", links).selectExpr("*", "1 + a % 12 AS depth")
    top_df = pairs.Pairing(
        left, table(spark, "k INT, b INT", links), ["k"]
    ).best_partners(["a", "depth"], ["b"], 12, "depth")
    sorted_rows = sorted(
        (a, -score, b) for (a, b), score in count_shared_keys(links).items()
    )
    expected = [
        (a, b, -score, rank)
        for _, partners in groupby(sorted_rows, key=lambda row: row[0])
        for rank, (a, score, b) in enumerate(partners, 1)
        if rank <= 1 + a % 12
    ]
    assert_rows(top_df.select("a", "b", "score", "rank"), expected)


@pytest.mark.parametrize("tile_side", [6, 1024], ids=["hubs", "plain"])
def test_best_partners_bounds_partition_size_for_a_skewed_id(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(pairs, "TILE_SIDE", tile_side)
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 500)
    rng = random.Random(7)
    links = [
        (key, member)
        for key in range(700)
        for member in [0, *rng.sample(range(1, 90), 2 if key > 1 else 20)]
    ]
    left, right = (table(spark, f"k INT, {name} INT", links) for name in "ab")
    partitioned_dfs = record_calls(monkeypatch, pairs, "_dealt", lambda *call: call[-1])
    top_df = pairs.Pairing(left, right, ["k"]).best_partners(["a"], ["b"], 3)

    sorted_rows = sorted(
        (a, -score, b) for (a, b), score in count_shared_keys(links).items()
    )
    top_by_id = (
        list(partners)[:3]
        for _, partners in groupby(sorted_rows, key=lambda row: row[0])
    )
    assert_rows(
        top_df,
        [
            (a, b, -score, rank)
            for top in top_by_id
            for rank, (a, score, b) in enumerate(top, 1)
        ],
    )
    task_sizes = [
        n
        for _, n in rows(
            partitioned_dfs[0].groupBy(spark_partition_id()).agg(F.sum(F.size("b")))
        )
    ]
    assert sum(task_sizes) > 6000 and max(task_sizes) < 1500


def test_partner_counts_are_exact_with_hubs(spark, links):
    right = table(spark, "k INT, b INT", links).selectExpr("*", "b % 2 AS parity")
    pairing = pairs.Pairing(table(spark, "k INT, a INT", links), right, ["k"])
    expected = Counter((a, b % 2) for a, b in count_shared_keys(links))
    counts = pairing.count_partners(["a"], ["b", "parity"], by=["parity"])
    assert_rows(counts, [(*key, n) for key, n in expected.items()])


@pytest.mark.parametrize("tile_side", [6, 1024], ids=["hubs", "plain"])
def test_count_partners_shuffles_arrays_into_bounded_partitions(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(pairs, "TILE_SIDE", tile_side)
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 500)
    rng = random.Random(7)
    links = [
        (key, member)
        for key in range(700)
        for member in [0, *rng.sample(range(1, 200), 3 if key > 1 else 20)]
    ]
    left, right = (table(spark, f"k INT, {name} INT", links) for name in "ab")
    partitioned_dfs = record_calls(monkeypatch, pairs, "_dealt", lambda *call: call[-1])
    counts = pairs.Pairing(left, right, ["k"]).count_partners(["a"], ["b"], by=[])

    assert_rows(counts, Counter(a for a, _ in count_shared_keys(links)).items())
    (arrays_df,) = partitioned_dfs
    task_sizes = [
        n
        for _, n in rows(
            arrays_df.groupBy(spark_partition_id()).agg(F.sum(F.size("_list")))
        )
    ]
    # On each low-degree key, three non-skewed ids get a four-element array; id 0 alone would get 2,800 elements.
    assert (
        arrays_df.count() < len(links)
        and sum(task_sizes) > 6000
        and max(task_sizes) < 1500
    )


@pytest.mark.parametrize(
    "by", [[], ["label"], ["b", "label"]], ids=["total", "by label", "by partner"]
)
@pytest.mark.parametrize("pairs_per_task", [5, 1000], ids=["busy", "plain"])
def test_null_ids_are_counted_once_and_null_join_keys_never_match(
    spark, monkeypatch, pairs_per_task, by
):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", pairs_per_task)
    left_rows = [
        (1, 1),
        (2, 1),
        (1, None),
        (2, None),
        (2, 2),
        (2, 2),
        (None, 3),
        (4, 4),
    ]
    right_rows = [
        (1, 7, "x"),
        (2, 7, "x"),
        (1, None, "x"),
        (2, None, "x"),
        (1, 7, None),
        (None, 8, "x"),
        (5, 9, "x"),
    ]
    left = table(spark, "k INT, a INT", left_rows)
    right = table(spark, "k INT, b INT, label STRING", right_rows)
    matches = {
        (a, b, label)
        for k, a in left_rows
        for key, b, label in right_rows
        if k is not None and k == key
    }
    expected = Counter(
        (a, *({"b": b, "label": label}[name] for name in by)) for a, b, label in matches
    )

    counts = pairs.Pairing(left, right, ["k"]).count_partners(["a"], ["b", "label"], by)
    assert_rows(counts, [(*key, n) for key, n in expected.items()])
    assert_rows(
        pairs.Pairing(left.limit(0), right, ["k"]).count_partners(
            ["a"], ["b", "label"], by
        ),
        [],
    )


def test_key_shared_by_all_ids_is_not_expanded_into_pairs(spark):
    """A self-join on this key would produce ten billion pairs."""
    hot_key_df = scratch.materialize(spark.range(100_000).selectExpr("0 AS k", "id"))
    left, right = (hot_key_df.toDF("k", name) for name in "ab")
    top_df = pairs.Pairing(left, right, ["k"]).best_partners(["a"], ["b"], 2)
    assert_rows(
        top_df.groupBy("b", "score", "rank").count(),
        [(0, 1, 1, 100_000), (1, 1, 2, 100_000)],
    )


def test_many_hot_keys_with_different_members_shuffle_few_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    view_matrix = np.vstack(
        [rng.random((200, 4000)) < 0.3, rng.random((3000, 4000)) < 0.001]
    )
    keys, members = np.nonzero(view_matrix)
    links = scratch.materialize(
        table(spark, "k BIGINT, m BIGINT", zip(keys.tolist(), members.tolist()))
    )
    scores = (view_matrix.T.astype(np.float32) @ view_matrix).astype(int)
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :5].tolist()
    expected = [
        (a, b, int(scores[a, b]), rank)
        for a, row in enumerate(top_ids)
        for rank, b in enumerate(row, 1)
    ]

    shuffled_dfs = []

    def spy_on(func):
        return lambda df, *args: shuffled_dfs.append(df) or func(df, *args)

    for func_name in ("spread", "aggregate", "top_k"):
        monkeypatch.setattr(pairs, func_name, spy_on(getattr(pairs, func_name)))
    pairing = pairs.Pairing(links.toDF("k", "a"), links.toDF("k", "b"), ["k"])
    assert_rows(pairing.best_partners(["a"], ["b"], 5), expected)
    assert (
        sum(df.count() for df in shuffled_dfs)
        < (view_matrix.sum(axis=1) ** 2).sum() / 100
    )


def packed_strip(membership, **numeric_columns):
    columns = {
        "set_no": np.arange(len(membership)),
        "hubs": [np.flatnonzero(row) for row in membership],
    } | numeric_columns
    return hub_tiles.pack_strip(
        ["set_no"], ["set_no", *numeric_columns], pa.table(columns)
    )


@pytest.mark.parametrize("n_hubs, density", [(3, 0.5), (130, 0.02), (700, 0.8)])
def test_popcounts_equal_a_matrix_product(n_hubs, density):
    rng = np.random.default_rng(n_hubs)
    left, right = (
        side[side.any(axis=1)] for side in rng.random((2, 150, n_hubs)) < density
    )
    overlap = left.astype(int) @ right.T
    weights = rng.integers(1, 9, len(right))
    min_scores = rng.integers(1, overlap.max() + 2, len(left))
    limits = rng.choice([1, 2, 3] * 9 + [2**33], len(left))
    left_strip = packed_strip(left, bar=min_scores, needed=limits)
    right_strip = packed_strip(right, n_partners=weights)

    top_pairs = [
        (a, b)
        for a, row in enumerate(overlap)
        for b in np.argsort(-row, kind="stable")[: limits[a]]
    ]
    expected = [
        (a, b, overlap[a, b], limits[a])
        for a, b in top_pairs
        if overlap[a, b] >= min_scores[a]
    ]
    assert_rows(hub_tiles.best_in_tile(left_strip, right_strip), expected)
    totals = (overlap > 0) @ weights
    assert_rows(
        hub_tiles.count_in_tile(left_strip, right_strip),
        [(a, 0, n) for a, n in enumerate(totals) if n],
    )


def test_tiles_are_scored_at_most_once_and_low_scoring_tiles_are_pruned(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "TILE_SIDE", 8)
    rng = np.random.default_rng(1)
    reduce_tiles = pairs._reduce_tiles
    scored_tiles = []
    n_strips = []
    view_matrix = rng.random((70, 640)) < np.repeat([0.8, 0.03], 320)
    links = scratch.materialize(
        table(spark, "k BIGINT, m BIGINT", np.argwhere(view_matrix).tolist())
    )
    scores = view_matrix.T.astype(int) @ view_matrix
    top_ids = np.argsort(-scores[:320], axis=1, kind="stable")[:, :3].tolist()

    def spy_reduce_tiles(tiles, left_strips, right_strips, *args):
        scored_tiles.extend(rows(tiles.select("left_strip", "right_strip")))
        n_strips[:] = left_strips.count(), right_strips.count()
        return reduce_tiles(tiles, left_strips, right_strips, *args)

    monkeypatch.setattr(pairs, "_reduce_tiles", spy_reduce_tiles)
    pairing = pairs.Pairing(
        links.where("m < 320").toDF("k", "a"), links.toDF("k", "b"), ["k"]
    )
    expected = [
        (a, b, int(scores[a, b]), rank)
        for a, row in enumerate(top_ids)
        for rank, b in enumerate(row, 1)
    ]
    assert_rows(pairing.best_partners(["a"], ["b"], 3), expected)
    assert (
        n_strips[0]
        < len(scored_tiles)
        == len(set(scored_tiles))
        < 0.7 * n_strips[0] * n_strips[1]
    )


def test_skew_join_splits_a_hot_key_between_two_aggregations(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 20 = 0, id, -1) AS k")
    with settings(spark, skew_conf):
        joined_df = with_group_total(skewed_df, ["k"], "count(*) AS n")
        assert "skew=true" in executed_plan(joined_df.groupBy("k", "n").max("id"))


def test_scratch_tables_are_written_to_the_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in name
        for name in materialized_df.inputFiles()
    )


def test_materialize_result_deletes_intermediates_but_keeps_result_and_cached_tables(
    spark,
):
    class CacheOwner:
        @computed_once
        def shared(self):
            return scratch.materialize(spark.range(2))

    owner, temp_files = CacheOwner(), []

    def build():
        temp_df, shared_df = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(2, 3)), lambda: owner.shared
        )
        temp_files.extend(Path(urlparse(name).path) for name in temp_df.inputFiles())
        return temp_df.union(shared_df)

    assert_rows(scratch.materialize_result(spark, build), [(0,), (1,), (2,)])
    assert_rows(owner.shared, [(0,), (1,)])
    assert temp_files and not any(path.exists() for path in temp_files)


def test_release_scratch_keeps_files_of_other_runs(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_own_folders", {})
    other_run_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY), "graphweft-of-another-run")
    other_run_dir.mkdir()
    scratch_path = Path(scratch.new_scratch_path(spark, "table"))
    scratch_path.mkdir(parents=True)
    scratch.release_scratch(spark)
    assert other_run_dir.exists() and not scratch_path.parent.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )
