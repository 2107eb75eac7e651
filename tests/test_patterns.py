"""Tests for triple pattern matching and wildcard search."""

import random
from collections import defaultdict

import pytest

from graphweft import vocabulary as v
from graphweft.operators.ontology import lookups
from graphweft.operators.ontology import patterns as matching
from graphweft.operators.ontology.patterns import Literal, match_patterns
from graphweft.operators.ontology.questions import find_redundant_statements
from graphweft.queries import ontology, ontology_sql
from tests.owl import OntologyBuilder
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def triples(spark):
    builder = OntologyBuilder()
    builder.add("a", "p", "b", "b", "a", Literal("c"), Literal("c", "en"))
    builder.add("b", "p", Literal("b"))
    builder.add("b", "q", "c", Literal("c", "en"))
    builder.add("c", "q", "d")
    return builder.triples(spark)


@pytest.mark.parametrize(
    "patterns, expected",
    [
        ([("a", "p", "?x"), ("?x", "q", "?X")], [("b", "c"), ("b", "c")]),
        ([("a", "p", "?x"), ("b", "q", "?x")], [("c",)]),
        ([("?x", "p", "?x")], [("a",)]),
        ([("?x", "?p", Literal("c"))], [("a", "p")]),
        ([("?x", "?p", "c")], [("b", "q")]),
    ],
)
def test_literals_never_equal_nodes(triples, patterns, expected):
    assert_rows(match_patterns(triples, patterns), expected)


def test_projection_keeps_duplicates_unless_distinct(triples):
    patterns = [("?x", "q", "?y")]
    assert_rows(match_patterns(triples, patterns, ["x"]), [("b",), ("b",), ("c",)])
    assert_rows(
        match_patterns(triples, patterns, ["x"], distinct=True), [("b",), ("c",)]
    )


@pytest.mark.parametrize(
    "patterns, select",
    [
        ([("?a", "p", "?b"), ("?c", "q", "?d")], None),
        ([("?a", "p", "b")], ["z"]),
        ([], None),
    ],
)
def test_rejects_invalid_patterns(triples, patterns, select):
    with pytest.raises(ValueError):
        match_patterns(triples, patterns, select)


def test_results_are_independent_of_pattern_order(spark, data_dir):
    solutions_df = ontology.match_patterns(
        spark, data_dir, ontology.PART_PATTERNS[::-1]
    )
    assert_matches_sql(solutions_df, data_dir, ontology_sql.PART_PATTERN_SOLUTIONS)


@pytest.fixture
def joins(monkeypatch):
    """Record the result of every `skew_join` call made during pattern matching."""
    results, original_join = [], matching.skew_join
    monkeypatch.setattr(
        matching,
        "skew_join",
        lambda *args: results.append(original_join(*args)) or results[-1],
    )
    return results


def test_triangle_pattern_with_hot_key_avoids_quadratic_join(spark, joins):
    rng = random.Random(1)
    spokes = [f"n{n}" for n in range(3000)]
    builder = OntologyBuilder()
    successors = defaultdict(set)
    spoke_edges = [rng.sample(spokes, 2) for _ in range(99)]
    for s, o in spoke_edges + [
        pair for n in spokes for pair in (("hub", n), (n, "hub"))
    ]:
        successors[builder.add(s, "p", o)].add(o)
    expected = [
        (a, b, c)
        for a in spokes
        for b in successors[a] - {"hub"}
        for c in successors[b]
        if a in successors[c]
    ]
    expected = {
        triangle[shift:] + triangle[:shift]
        for triangle in expected
        for shift in range(3)
    }
    assert_rows(
        match_patterns(
            builder.triples(spark),
            [("?a", "p", "?b"), ("?b", "p", "?c"), ("?c", "p", "?a")],
        ),
        expected,
    )
    assert max(df.count() for df in joins) < 2 * len(builder.rows)


def test_chain_pattern_with_hot_key_is_pruned_before_join(spark, joins):
    builder = OntologyBuilder()
    for n in range(2000):
        builder.add(f"in{n}", "p", "hub")
        builder.add("hub", "q", f"out{n}", f"other{n}")
        builder.add(f"elsewhere{n}", "r", "here", "there", "everywhere")
    builder.add("out7", "r", "end")
    result_df = match_patterns(
        builder.triples(spark),
        [("?a", "p", "?b"), ("?b", "q", "?c"), ("?c", "r", "?d")],
        ["a", "d"],
    )
    assert_rows(result_df, [(f"in{n}", "end") for n in range(2000)])
    assert max(df.count() for df in joins) == 2000


def test_redundancy_requires_two_hops_of_same_transitive_property(spark):
    builder = OntologyBuilder()
    for p in (builder.prop("in", v.TRANSITIVE), builder.prop("near"), v.SUBPROPERTY_OF):
        builder.add("a", p, "a", "b", "c", "d", "d", "e", Literal("f"))
        builder.add("b", p, "d", Literal("f"))
        builder.add("c", p, "d")
    builder.add("b", v.SUBCLASS_OF, "e")
    assert_rows(
        find_redundant_statements(builder.ontology(spark)),
        [("a", p, "d", "b", 2) for p in ("in", v.SUBPROPERTY_OF)],
    )
    assert find_redundant_statements(OntologyBuilder().ontology(spark)).isEmpty()


def test_class_with_many_children_and_parents_avoids_join_explosion(spark, joins):
    builder = OntologyBuilder()
    for n in range(2000):
        builder.add(
            f"child{n}",
            v.SUBCLASS_OF,
            builder.add("hub", v.SUBCLASS_OF, f"parent{n}"),
            f"parent{2 * n}",
        )
    expected = [
        (f"child{n}", v.SUBCLASS_OF, f"parent{2 * n}", "hub", 1) for n in range(1000)
    ]
    assert_rows(find_redundant_statements(builder.ontology(spark)), expected)
    assert max(df.count() for df in joins) < 2 * len(builder.rows)


def test_search_uses_index_above_inline_pattern_limit(spark, data_dir, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_INLINE_PATTERNS", 2)
    assert_matches_sql(
        ontology.search_iri(spark, data_dir), data_dir, ontology_sql.MATCHING_IRIS
    )
