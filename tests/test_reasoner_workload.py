"""Test that the reasoners avoid redundant work and keep intermediate results small."""

from graphweft import vocabulary as v
from graphweft.operators.inference import (
    consistency,
)
from graphweft.plans import paths
from tests.owl import EX, OntologyBuilder
from tests.support import assert_rows, record_calls, rows, settings, table


def test_shared_union_operand_does_not_fan_out_over_its_subclasses(spark, monkeypatch):
    builder, n_diets = OntologyBuilder(), 100
    eats = builder.prop(EX("eats"))
    builder.group(EX("Meat"), EX("Leaf"))
    for n in range(n_diets):
        builder.cls(
            EX(f"Diet{n}"),
            builder.only(
                eats,
                builder.any_of(EX("Leaf"), builder.cls(EX(f"Herb{n}"), EX("Leaf"))),
            ),
        )
    builder.add(
        builder.add(EX("cheat"), v.TYPE, EX("Diet0")),
        eats,
        builder.add(EX("steak"), v.TYPE, EX("Meat")),
    )

    join_row_counts = record_calls(
        monkeypatch, consistency, "skew_join", lambda *call: call[-1].count()
    )
    assert_rows(
        consistency.inconsistent_individuals(builder.ontology(spark)),
        [(EX("cheat"), "only")],
    )
    assert max(join_row_counts) < 10 * n_diets


def test_deep_chain_does_not_rematerialize_short_paths(spark, monkeypatch):
    short_edges = [(n, -n) for n in range(100, 400)]
    edges = table(
        spark,
        "src INT, dst INT",
        [*short_edges, *((n, (n + 1) % 12) for n in range(12))],
    )
    n_materialized = record_calls(
        monkeypatch, paths, "materialize_measured", lambda *call: call[-1][0].count()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        paths_df = paths.shortest_paths(edges)
    cycle_paths = [
        (n, (n + distance) % 12, distance)
        for n in range(12)
        for distance in range(1, 13)
    ]
    assert_rows(paths_df, cycle_paths + [(*edge, 1) for edge in short_edges])
    assert sum(n_materialized) == len(cycle_paths) + len(short_edges)


def test_completed_paths_are_not_extended_again(spark, monkeypatch):
    edges = table(
        spark,
        "src INT, dst INT",
        [*((n, -n) for n in range(100, 400)), *((n, n + 1) for n in range(5))],
    )
    n_extended = record_calls(
        monkeypatch, paths, "_extend", lambda paths_df, *_: paths_df.count()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert paths.shortest_paths(edges).count() == 300 + 15
    assert n_extended == [305, 9]
