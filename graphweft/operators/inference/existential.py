"""Classification by definitions built from arbitrarily nested intersections and `some` and `value` restrictions."""

from pyspark.sql import DataFrame

from graphweft import vocabulary as v
from graphweft.functions.iris import BLANK_PREFIX, is_named
from graphweft.operators.inference.normal_form import ROLE, NormalForm, axiom, axioms
from graphweft.operators.inference.rules import (
    by_subject,
    compose,
    intersection_rule,
    restriction_rule,
    saturate,
)
from graphweft.operators.ontology.model import Ontology
from graphweft.plans.frames import run_concurrently, union_all
from graphweft.plans.scratch import AppendOnlyTable, materialize


def classify_existential(ontology: Ontology) -> DataFrame:
    """Return (cls, defined_class) for each declared class that satisfies another class's definition.

    Classification uses a class's asserted ancestors and its asserted or inherited restrictions. An
    inferred defined class can satisfy parts of other definitions, but nothing else is inherited from it.
    """
    expressions, closure = run_concurrently(
        ontology.spark, lambda: ontology.expressions, lambda: ontology.classes.closure
    )
    definitions = ontology.links(v.EQUIVALENT_CLASS).where(is_named("s"))
    normal_form = NormalForm(
        expressions.where("kind IN ('and', 'some', 'value')"), definitions.select("o")
    )

    subclass_edges = (
        ontology.links(v.SUBCLASS_OF)
        .where(is_named("s"))
        .selectExpr("s AS cls", "o AS node")
    )
    supported = normal_form.occurrences.where(
        f"kind = 'value' OR (kind = 'some' AND NOT startswith(operand, '{BLANK_PREFIX}'))"
    )
    goal_props = materialize(
        normal_form.operands.where("is_goal").select("kind", "prop").distinct()
    )
    asserted = subclass_edges.join(
        supported.join(goal_props, ["kind", "prop"], "left_semi"), "node"
    )
    restrictions = ontology.classes.inherit(
        asserted.select("cls", "kind", "prop", "operand")
    )
    encoded = normal_form.encode(
        axioms(closure, axiom("under", "sub", "sup")),
        axioms(definitions, axiom("defines", "o", "s")),
        axioms(restrictions, axiom("offer", "cls", "operand", ROLE)),
        axioms(
            normal_form.operands,
            axiom("describes", "expr", "node", when="expr != node"),
            axiom("and", "expr", "operand", when="is_goal AND kind = 'and'"),
            axiom("goal", "expr", "operand", ROLE, when="is_goal AND kind != 'and'"),
        ),
    )

    definition_edges = encoded.table("defines", "sub", "sup")
    aliases = union_all(
        definition_edges, encoded.table("describes", "sub", "sup")
    ).toDF("sup", "named")
    rules = (intersection_rule(encoded), restriction_rule(encoded))

    def apply_rules(new_facts: DataFrame, known_facts: DataFrame) -> DataFrame:
        satisfied = union_all(
            new_facts, *(rule(new_facts, known_facts) for rule in rules)
        )
        expanded = satisfied.join(aliases, "sup", "left").selectExpr(
            "sub", "explode(array(sup, named)) AS sup"
        )
        return expanded.where("sup IS NOT NULL")

    seed = by_subject(
        union_all(
            encoded.identity.where("sub >= 0"), encoded.table("under", "sub", "sup")
        )
    )
    classified = encoded.decode(
        compose(
            saturate(AppendOnlyTable(seed), apply_rules), definition_edges
        ).distinct()
    )
    return classified.toDF("cls", "defined_class").join(
        ontology.typed(v.CLASS, name="cls"), "cls", "left_semi"
    )
