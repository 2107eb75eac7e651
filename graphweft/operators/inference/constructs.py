"""Classification by individual OWL constructs over the asserted class hierarchy.

Under the open-world assumption, an unlisted component may still be present. Proving "only" or "none"
therefore requires a closure axiom (an `only` restriction), and "at least n" requires provably distinct fillers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from graphweft import vocabulary as v
from graphweft.functions.iris import is_blank, is_named
from graphweft.operators.inference.disjointness import (
    disjoint_members,
    aggregate_member_bounds,
    keys_with_disjoint_fillers,
)
from graphweft.operators.ontology.axioms import CARDINALITY
from graphweft.operators.ontology.hierarchy import Hierarchy
from graphweft.operators.ontology.model import Ontology
from graphweft.plans.frames import (
    aggregate,
    create_names_table,
    skew_join,
    run_concurrently,
    union_all,
)
from graphweft.plans.scratch import materialize


def classify_union(ontology: Ontology) -> DataFrame:
    """Infer (sub, sup, rule) subclass relations for classes defined as a union of named classes.

    Rule `member`: every subclass of a member is a subclass of the union. Rule `common`: the union
    is a subclass of every superclass shared by all its members.
    """
    run_concurrently(
        ontology.spark, lambda: ontology.lists, lambda: ontology.classes.closure
    )
    unions = materialize(
        _class_definitions(ontology).join(_named_unions(ontology), "node")
    )
    member_subclasses = ontology.classes.inherit(unions, "member")
    ancestor_counts = aggregate(
        ontology.classes.with_ancestors(unions, "member", "sup"),
        ["defined_class", "node", "list_id", "arity", "sup"],
        "count(*) AS n",
    )
    return (
        union_all(
            member_subclasses.selectExpr(
                "member AS sub", "defined_class AS sup", "'member' AS rule"
            ),
            ancestor_counts.where("n = arity").selectExpr(
                "defined_class AS sub", "sup", "'common' AS rule"
            ),
        )
        .where("sub != sup")
        .distinct()
    )


def classify_universal(ontology: Ontology) -> DataFrame:
    """Return (cls, defined_class) for classes that satisfy a definition of the form `A and P only F`.

    A subclass of A qualifies through `P only G`, or `P some G` for a functional P, if every member
    of G is a subclass of a member of F. F and G are named classes or unions of named classes.
    """
    restrictions = ontology.restrictions(["only", "some"])
    functional_props = ontology.typed(v.FUNCTIONAL, name="prop").selectExpr(
        "prop", "true AS functional"
    )
    closure_axioms = skew_join(restrictions, functional_props, ["prop"], "left").where(
        "filler_kind != 'literal' AND (kind = 'only' OR functional)"
    )
    definitions, unions, closure_axioms, _ = run_concurrently(
        ontology.spark,
        lambda: materialize(
            _qualified_definitions(ontology, "only").where("filler_kind != 'literal'")
        ),
        lambda: materialize(_named_unions(ontology)),
        lambda: materialize(
            closure_axioms.selectExpr("cls", "prop", "filler AS given")
        ),
        lambda: ontology.classes.closure,
    )
    candidates = materialize(
        _candidate_restrictions(ontology, definitions, closure_axioms).select(
            "cls", "defined_class", "given", "filler"
        )
    )

    given_members = _expand_union_members(
        candidates.select("given", "filler").distinct(), "given", unions
    )
    allowed_members = _expand_union_members(
        definitions.select("filler").distinct(), "filler", unions
    )
    subsumed_members = ontology.classes.with_ancestors(
        given_members, "member", "sup"
    ).join(
        allowed_members.selectExpr("filler", "member AS sup"),
        ["filler", "sup"],
        "left_semi",
    )
    member_counts = aggregate(
        subsumed_members,
        ["given", "filler", "list_id", "arity"],
        "count(DISTINCT member) AS n",
    )
    qualified = candidates.join(
        member_counts.where("n = arity"), ["given", "filler"], "left_semi"
    )
    return qualified.select("cls", "defined_class").distinct()


def classify_complement(
    ontology: Ontology, root: str, prop: str, excluded_classes: Sequence[str]
) -> DataFrame:
    """Determine whether each `item` under `root` has no `prop` values in the excluded classes.

    The `verdict` is `no` if it has such a value, `yes` if an `only` restriction rules out every
    excluded class, and `unknown` otherwise.
    """
    spark, classes = ontology.spark, ontology.classes
    restrictions = ontology.restrictions(["some", "only"], [prop]).where(
        "filler_kind != 'literal'"
    )
    asserted, unions, members, _ = run_concurrently(
        spark,
        lambda: materialize(restrictions),
        lambda: materialize(_named_unions(ontology)),
        lambda: disjoint_members(ontology),
        lambda: classes.closure,
    )
    excluded_fillers = classes.inherit(
        create_names_table(spark, "filler", *excluded_classes), "filler"
    )
    refuted = asserted.where("kind = 'some'").join(
        excluded_fillers, "filler", "left_semi"
    )

    allowed = _expand_union_members(asserted.where("kind = 'only'"), "filler", unions)
    disjoint = skew_join(
        allowed,
        _classes_disjoint_from_all(classes, members, excluded_classes),
        ["member"],
        "left_semi",
    )
    proven = aggregate(
        disjoint, ["cls", "filler", "list_id", "arity"], "count(*) AS n"
    ).where("n = arity")

    findings = union_all(
        create_names_table(spark, "cls", root).selectExpr("cls", "'item' AS finding"),
        refuted.selectExpr("cls", "'no' AS finding"),
        proven.selectExpr("cls", "'yes' AS finding"),
    )
    verdicts = aggregate(
        classes.inherit(materialize(findings)),
        ["cls"],
        "any(finding = 'item') AS is_item",
        "CASE WHEN any(finding = 'no') THEN 'no' "
        "WHEN any(finding = 'yes') THEN 'yes' ELSE 'unknown' END AS verdict",
    )
    return verdicts.where("is_item").selectExpr("cls AS item", "verdict")


def classify_min_cardinality(ontology: Ontology) -> DataFrame:
    """Return (cls, defined_class) for classes that satisfy a definition of the form `A and P min n`.

    A subclass of A qualifies if it has `P some F` for n pairwise disjoint named classes F.
    """

    def materialize_definitions() -> DataFrame:
        min_definitions = _qualified_definitions(ontology, "min").selectExpr(
            "defined_class", "cls", "prop", f"{CARDINALITY.format('filler')} AS n"
        )
        return materialize(min_definitions.where("n > 0"))

    definitions, asserted, members, _ = run_concurrently(
        ontology.spark,
        materialize_definitions,
        lambda: materialize(
            ontology.restrictions(["some"]).where("filler_kind = 'iri'")
        ),
        lambda: disjoint_members(ontology),
        lambda: ontology.classes.closure,
    )
    filler_ancestors = ontology.classes.with_ancestors(
        asserted.select("filler").distinct(), "filler", "sup"
    )
    candidates, member_bounds = run_concurrently(
        ontology.spark,
        lambda: materialize(
            _candidate_restrictions(
                ontology, definitions, asserted.select("cls", "prop", "filler")
            )
        ),
        lambda: materialize(
            aggregate_member_bounds(filler_ancestors, ["filler"], members)
        ),
    )
    join_keys = ["cls", "prop", "n"]
    proven = keys_with_disjoint_fillers(
        candidates.select(*join_keys, "filler").distinct(), join_keys, member_bounds
    )
    return (
        candidates.join(proven, join_keys, "left_semi")
        .select("cls", "defined_class")
        .distinct()
    )


def _classes_disjoint_from_all(
    classes: Hierarchy, members: DataFrame, excluded: Sequence[str]
) -> DataFrame:
    """Return the classes, in column `member`, that are disjoint from every excluded class."""
    ancestors = classes.with_ancestors(
        create_names_table(members.sparkSession, "ban", *excluded), "ban", "sup"
    )
    candidates = members.join(
        aggregate_member_bounds(ancestors, ["ban"], members), "group_id"
    )
    disjoint = classes.inherit(
        candidates.where("member != low OR member != high").select("member", "ban"),
        "member",
    )
    return aggregate(disjoint, ["member"], "count(DISTINCT ban) AS n").where(
        f"n = {len(set(excluded))}"
    )


def _class_definitions(ontology: Ontology) -> DataFrame:
    equivalences = ontology.links(v.EQUIVALENT_CLASS).where(is_named("s"))
    return equivalences.selectExpr("s AS defined_class", "o AS node").distinct()


def _distinct_operands(ontology: Ontology, predicate: str) -> DataFrame:
    """Return the distinct members of each `predicate` list, with the list's `arity` and `all_named` flag."""
    operands = (
        ontology.listed_by(predicate)
        .select("node", "list_id", "member", "member_kind")
        .distinct()
    )
    list_stats = aggregate(
        operands,
        ["node", "list_id"],
        "count(*) AS arity",
        "every(member_kind = 'iri') AS all_named",
    )
    return skew_join(operands, list_stats, ["node", "list_id"])


def _named_unions(ontology: Ontology) -> DataFrame:
    """Return (node, list_id, member, arity) rows for unions whose members are all IRIs."""
    unions = _distinct_operands(ontology, v.OWL("unionOf"))
    return unions.where("all_named").select("node", "list_id", "member", "arity")


def _expand_union_members(df: DataFrame, column: str, unions: DataFrame) -> DataFrame:
    """Expand the filler in `column` to one row per `member`: the filler itself if named, else its union operands."""
    anonymous_unions = unions.where(is_blank("node")).withColumnRenamed("node", column)
    joined = df.join(anonymous_unions, column, "left").selectExpr(
        *df.columns,
        "list_id",
        f"coalesce(member, {column}) AS member",
        "coalesce(arity, 1) AS arity",
    )
    return joined.where(is_named("member"))


def _qualified_definitions(ontology: Ontology, kind: str) -> DataFrame:
    """Return definitions that intersect exactly one named class, `cls`, and one restriction of the given kind."""
    operands = ontology.listed_by(v.OWL("intersectionOf"))
    pairs = aggregate(
        operands,
        ["node", "list_id"],
        "min(member) AS low",
        "max(member) AS high",
        "count(DISTINCT member) = 2 AND every(member_kind != 'literal') AS is_pair",
    )
    symmetric_pairs = (
        pairs.where("is_pair")
        .join(_class_definitions(ontology), "node")
        .selectExpr("defined_class", "stack(2, low, high, high, low) AS (cls, node)")
    )
    return symmetric_pairs.where(is_named("cls")).join(
        ontology.restriction_nodes([kind]), "node"
    )


def _candidate_restrictions(
    ontology: Ontology, definitions: DataFrame, asserted: DataFrame
) -> DataFrame:
    """Join the subclasses of each definition's `cls` to their asserted or inherited restrictions on its `prop`."""
    subclasses, restrictions = (
        ontology.classes.inherit(df).drop("distance") for df in (definitions, asserted)
    )
    return subclasses.join(restrictions, ["cls", "prop"])
