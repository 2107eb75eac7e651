"""Tests that the catalog report queries reuse intermediate results."""

from graphweft.operators.ontology.catalog import Catalog
from graphweft.operators.ontology.model import Ontology
from graphweft.vocabulary import MENU
from tests.owl import EX, OntologyBuilder
from tests.support import assert_rows, record_calls, rows


def test_queries_reuse_precomputed_restrictions(spark, monkeypatch):
    builder = OntologyBuilder()
    has_component = MENU("hasComponent")
    has_origin = MENU("hasOrigin")
    builder.cls(
        EX("Soup"),
        builder.some(has_component, EX("Cod")),
        builder.some(has_component, EX("Cod")),
        builder.only(has_component, EX("Fish")),
    )
    builder.cls(
        EX("Stew"),
        builder.some(has_component, builder.any_of(EX("Cod"), EX("Eel"))),
        builder.value(has_origin, EX("Coast")),
    )
    ontology = builder.ontology(spark)
    restrictions_df = ontology.all_restrictions()
    assert_rows(restrictions_df, rows(ontology.restrictions()))

    restriction_node_calls = record_calls(
        monkeypatch, Ontology, "restriction_nodes", lambda *call: call
    )
    catalog = Catalog(ontology, restrictions=restrictions_df)
    assert_rows(catalog.components, [(EX("Soup"), EX("Cod"))])
    assert_rows(
        catalog.group_by_origin().select("cls", "origin"), [(EX("Stew"), EX("Coast"))]
    )
    assert_rows(
        catalog.property_values([has_component], inherit=False),
        [(EX("Soup"), has_component, EX("Cod"), False)],
    )
    assert not restriction_node_calls
