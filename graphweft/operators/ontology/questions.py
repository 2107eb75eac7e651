"""Graph pattern queries and the two standard reports for a menu ontology."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from graphweft import vocabulary as v
from graphweft.functions.iris import BLANK_PREFIX
from graphweft.operators.ontology.catalog import Catalog
from graphweft.operators.ontology.hierarchy import Hierarchy
from graphweft.operators.ontology.model import Ontology
from graphweft.operators.ontology.patterns import match_patterns
from graphweft.plans.frames import (
    aggregate,
    create_names_table,
    skew_join,
    run_concurrently,
    union_all,
)
from graphweft.plans.scratch import materialize


def find_redundant_statements(ontology: Ontology) -> DataFrame:
    """Return the asserted (s, p, o) triples that follow from two other triples by transitivity of p.

    Covers subclass, subproperty and all properties declared transitive. `n_via` counts the intermediate nodes
    on two-hop paths from s to o, and `via` is the smallest of them. Literals and self-loops are ignored. Rows
    are evaluated independently: triples on a cycle may imply each other, so removing all of them is not safe.
    """
    built_in = create_names_table(ontology.spark, "p", v.SUBCLASS_OF, v.SUBPROPERTY_OF)
    transitive_props = union_all(built_in, ontology.typed(v.TRANSITIVE, name="p"))
    links = ontology.triples.where("o_kind != 'literal' AND s != o")
    edges = materialize(skew_join(links, transitive_props, ["p"], "left_semi"))
    triangles = match_patterns(
        edges, [("?s", "?p", "?o"), ("?s", "?p", "?via"), ("?via", "?p", "?o")]
    )
    return aggregate(
        triangles, ["s", "p", "o"], "min(via) AS via", "count(DISTINCT via) AS n_via"
    )


def classes_with_restriction(
    ontology: Ontology, prop: str, category: str | None = None
) -> DataFrame:
    """Return every `cls` with an asserted restriction of any kind on `prop`.

    If `category` is given, only `some` restrictions whose filler is a direct subclass of it match.
    """
    patterns = [
        ("?node", v.ON_PROPERTY, prop),
        ("?node", v.TYPE, v.RESTRICTION),
        ("?cls", v.SUBCLASS_OF, "?node"),
    ]
    if category:
        filler_patterns = [
            ("?filler", v.SUBCLASS_OF, category),
            ("?node", v.OWL("someValuesFrom"), "?filler"),
        ]
        patterns = filler_patterns + patterns
    return match_patterns(ontology.triples, patterns, ["cls"], distinct=True)


def answer_graph_questions(ontology: Ontology, terms: v.Terms = v.MENU) -> DataFrame:
    """Run the graph pattern queries and return (question, term, detail), with blank nodes shown as `_:`.

    * `describe`: the triples whose subject is the named item class.
    * `edges`: all subclass triples.
    * `named_items`, `vegetables`: the direct subclasses of these two classes.
    * `items`: the transitive subclasses of the item class.
    * `with_component`: the classes with a restriction of any kind on their components.
    * `with_vegetable`: the classes that require a component from a direct subclass of the vegetable class.
    """
    has_component = terms("hasComponent")
    vegetable = terms("VegetableComponent")
    subclass_edges = ontology.links(v.SUBCLASS_OF).selectExpr("s AS sub", "o AS sup")
    class_results = {
        "named_items": match_patterns(
            ontology.triples, [("?cls", v.SUBCLASS_OF, terms("NamedItem"))]
        ),
        "vegetables": match_patterns(
            ontology.triples, [("?cls", v.SUBCLASS_OF, vegetable)]
        ),
        "items": Hierarchy(subclass_edges)
        .under(terms("Item"))
        .selectExpr("member AS cls"),
        "with_component": classes_with_restriction(ontology, has_component),
        "with_vegetable": classes_with_restriction(ontology, has_component, vegetable),
    }

    def select_triples(position: str, iri: str, term: str) -> DataFrame:
        triples = ontology.triples.where(col(position) == iri).distinct()
        return triples.selectExpr(
            f"{term} AS term", f"if(o_kind = 'blank', '{BLANK_PREFIX}', o) AS detail"
        )

    answers = {
        name: df.selectExpr("cls AS term", "STRING(NULL) AS detail")
        for name, df in class_results.items()
    }
    answers["describe"] = select_triples("s", terms("NamedItem"), term="p")
    answers["edges"] = select_triples("p", v.SUBCLASS_OF, term="s")
    term_expr = (
        f"if(startswith(term, '{BLANK_PREFIX}'), '{BLANK_PREFIX}', term) AS term"
    )
    return union_all(
        *(
            df.selectExpr(f"'{name}' AS question", term_expr, "detail")
            for name, df in answers.items()
        )
    )


def answer_catalog_questions(
    catalog: Catalog, component: str = "EmberRelishComponent"
) -> DataFrame:
    """Run the ten catalog queries and return (exercise, term, detail, n).

    1. Items with fish.
    2. Items with a vegetable.
    3. Named items with a hot component.
    4. Named items with two cheeses or the cheese blend.
    5. Classes grouped by their first origin.
    6. Each class's directly asserted components and base.
    7. Items with `component`, a local name in the vocabulary.
    8. Components grouped by category.
    9. Named items that don't explicitly list the fish class as a component.
    10. Co-occurrence counts of component pairs.
    """
    terms = catalog.terms
    spark = catalog.ontology.spark
    component_lookup = create_names_table(spark, "term", terms(component))
    root = terms("Component")
    fish = terms("FishComponent")
    props = [terms("hasComponent"), terms("hasBase")]
    cheese_args = (terms("CheeseComponent"), 2, terms("CheeseBlendComponent"))
    item_columns = ["item AS term"]
    queries = {
        1: (lambda: catalog.items_with_category([fish]), item_columns),
        2: (
            lambda: catalog.items_with_category([terms("VegetableComponent")]),
            item_columns,
        ),
        3: (lambda: catalog.items_at_level(terms("Hot")), item_columns),
        4: (lambda: catalog.items_with_min_category(*cheese_args), item_columns),
        5: (catalog.group_by_origin, ["origin AS term", "cls AS detail"]),
        6: (
            lambda: catalog.property_values(props, inherit=False),
            ["cls AS term", "filler AS detail"],
        ),
        7: (lambda: catalog.items_with_component(component_lookup), item_columns),
        8: (
            lambda: catalog.members_by_category(root),
            ["category AS term", "member AS detail"],
        ),
        9: (lambda: catalog.items_without_component(fish), item_columns),
        10: (catalog.component_pairs, ["pair_key AS term", "n"]),
    }

    def run_query(exercise: int) -> DataFrame:
        query, columns = queries[exercise]
        return materialize(
            query().selectExpr(f"{exercise} AS exercise", *columns).distinct()
        )

    answers = run_concurrently(
        spark, *(partial(run_query, exercise) for exercise in queries)
    )
    return union_all(*answers, pad=True).select("exercise", "term", "detail", "n")
