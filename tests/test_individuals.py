"""Tests for merging individuals and detecting inconsistencies, checked against a brute-force reference."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from graphweft import vocabulary as v
from graphweft.queries import inference
from graphweft.sources.stored import StoredTable
from tests.brute_force.ontology import Graph
from tests.owl import EX, OntologyBuilder
from tests.support import assert_rows, rows


def add_merge_cases(builder):
    mother = builder.prop(EX("mother"), v.FUNCTIONAL)
    code = builder.prop(EX("code"), v.INVERSE_FUNCTIONAL)
    builder.add(builder.prop(EX("birthMother")), v.SUBPROPERTY_OF, mother)
    builder.add(builder.prop(EX("codeOf")), v.INVERSE_OF, code)
    # Merges cascade: each generation can be merged only after the previous one.
    builder.add(EX("badge"), EX("codeOf"), EX("a0"), EX("b0"))
    for n in range(3):
        builder.add(EX(f"a{n}"), mother, EX(f"a{n + 1}"))
        builder.add(EX(f"b{n}"), EX("birthMother"), EX(f"b{n + 1}"))
    builder.group(EX("a3"), EX("b3"), kind="AllDifferent")

    rng = random.Random(1)
    individuals = [EX(f"name{n}") for n in range(300)]
    builder.group(*(disjoint_classes := [EX(name) for name in ("Cat", "Dog", "Fox")]))
    builder.cls(EX("Kitten"), EX("Cat"))
    for n, name in enumerate(individuals):
        builder.add(name, code, EX("shared" if n < 150 else f"code{n // 3}"))
        builder.add(
            name,
            v.TYPE,
            *rng.sample([*disjoint_classes, EX("Kitten")], rng.choice([0, 1, 1, 2])),
        )
    builder.group(*rng.sample(individuals, 9), kind="AllDifferent")


def add_contradiction_cases(builder):
    eats = builder.prop(EX("eats"))
    drinks = builder.prop(EX("drinks"), v.FUNCTIONAL)
    builder.group(EX("Meat"), EX("Fruit"), EX("Nut"), EX("Grain"))
    builder.add(EX("steak"), v.TYPE, EX("Meat"))
    builder.cls(
        EX("Seed"), builder.any_of(EX("Nut"), builder.all_of(EX("Grain"), EX("Small")))
    )
    diets = {
        "vegan": builder.only(eats, builder.any_of(EX("Fruit"), EX("Seed"))),
        "unsure": builder.only(eats, builder.any_of(EX("Fruit"), EX("Unknown"))),
        "meatless": builder.none_of(builder.some(eats, EX("Meat"))),
        "picky": builder.only(eats, builder.none_of(EX("Meat"))),
    }
    for name, diet in diets.items():
        builder.add(builder.add(EX(name), v.TYPE, diet), eats, EX("steak"))
    builder.add(
        builder.add(EX("juicer"), v.TYPE, builder.some(drinks, EX("Fruit"))),
        drinks,
        EX("steak"),
    )
    builder.cls(
        EX("Bystander"), builder.only(drinks, builder.any_of(EX("Fruit"), EX("Nut")))
    )
    builder.group(builder.value(drinks, EX("tea")), builder.value(drinks, EX("tea")))
    builder.add(EX("twofold"), drinks, EX("tea"))
    builder.add(
        EX("ghost"),
        v.TYPE,
        v.INDIVIDUAL,
        builder.cls(
            EX("Needy"),
            builder.some(eats, builder.cls(EX("Both"), EX("Nut"), EX("Meat"))),
        ),
    )


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory):
    """Write the test tables plus the cases above; return their directory and the matching brute-force graph."""
    builder = OntologyBuilder("individuals")
    input_dir = tmp_path_factory.mktemp("individuals")
    add_merge_cases(builder)
    add_contradiction_cases(builder)
    core, menus = (
        pq.read_table(f"{data_dir}/{name}_triples.parquet") for name in ("core", "menu")
    )
    cases = pa.Table.from_pylist(
        [dict(zip(menus.column_names, ("cases", *row))) for row in builder.rows],
        menus.schema,
    )
    pq.write_table(core, input_dir / "core_triples.parquet")
    pq.write_table(pa.concat_tables([menus, cases]), input_dir / "menu_triples.parquet")
    return str(input_dir), Graph(
        row[1:] for triples in (core, menus, cases) for row in rows(triples)
    )


def test_merged_individuals_and_facts_match_brute_force(spark, tables, tmp_path):
    input_dir, graph = tables
    expected = {row[0]: row for row in graph.merged_individuals()}
    assert expected[EX("b3")] == (EX("b3"), EX("a3"), 2, "different", EX("a3"))
    assert {row[3] for row in expected.values() if row[2] == 150} == {
        None,
        "different",
        "disjoint",
    }
    assert_rows(
        inference.merge_individuals(spark, input_dir, str(tmp_path)), expected.values()
    )
    canonical_facts = {(expected[s][1], p, expected[o][1]) for s, p, o in graph.facts()}
    assert_rows(StoredTable.load(spark, f"{tmp_path}/merged_facts"), canonical_facts)


def test_inconsistent_individuals_match_brute_force(spark, tables):
    input_dir, graph = tables
    expected = graph.inconsistent_individuals()
    reasons = {
        name.removeprefix(EX): reason
        for name, reason in expected
        if name.startswith(EX) and "name" not in name
    }
    assert reasons == {
        "vegan": "only",
        "picky": "only",
        "juicer": "only",
        "meatless": "disjoint",
        "twofold": "disjoint",
        "ghost": "unsatisfiable",
    }
    assert_rows(inference.inconsistent_individuals(spark, input_dir), expected)
