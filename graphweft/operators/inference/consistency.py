"""Consistency checks for individuals whose asserted and inferred classes contradict the ontology.

Two nodes are *disjoint* if they are distinct members of a group of disjoint classes, or one is the complement
of the other. An individual is *excluded* from any node disjoint with one of its classes, from any subclass of
an excluded node, and from any union whose operands are all excluded.
"""

from pyspark.sql import DataFrame

from graphweft import vocabulary as v
from graphweft.functions.iris import BLANK_PREFIX
from graphweft.operators.inference.contradictions import unsatisfiable_classes
from graphweft.operators.inference.derivation import Derivation
from graphweft.operators.inference.disjointness import (
    DISTINCT_MEMBERS_CONDITION,
    add_side_suffix,
    find_disjointness_violations,
    aggregate_member_bounds,
)
from graphweft.operators.inference.individuals import (
    derive_memberships,
    individual_nodes,
)
from graphweft.operators.inference.normal_form import Encoded, NormalForm, axiom, axioms
from graphweft.operators.inference.rules import MAX_PASSES
from graphweft.operators.ontology.model import Ontology
from graphweft.operators.ontology.sections import SectionedOntology
from graphweft.plans.frames import (
    aggregate,
    skew_join,
    run_concurrently,
    union_all,
    with_match_flag,
)
from graphweft.plans.paths import propagate_from_sources
from graphweft.plans.scratch import AppendOnlyTable, materialize

_OPPOSITION_GROUP_PREFIX = f"{BLANK_PREFIX} opposition "
_QUERY_KEY = ["target", "node"]


def inconsistent_individuals(
    ontology: Ontology, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return an (individual, reason) row for each reason that applies; no result is returned if the rules don't converge.

    * `disjoint`: the individual belongs to two disjoint nodes.
    * `unsatisfiable`: it belongs to a class that can have no instances.
    * `only`: it belongs to `P only F` and is related by P to an individual that is excluded from F.

    A missing fact or type is not a contradiction, and individuals are never merged.
    """
    ontology = SectionedOntology(ontology.triples)
    derivation, unsatisfiable_names = run_concurrently(
        ontology.spark,
        lambda: _materialize_check_inputs(
            _derive_with_clash_nodes(ontology, max_passes)
        ),
        lambda: materialize(unsatisfiable_classes(ontology).selectExpr("cls AS name")),
    )
    encoded = derivation.encoded
    individuals = individual_nodes(encoded)
    disjoint_nodes = materialize(encoded.table("opposed", "group_id", "sup", "member"))
    # Identical expressions share a node, but still count as distinct members of a group.
    pairs_with_members = skew_join(
        derivation.pairs, disjoint_nodes.select("sup", "member").distinct(), ["sup"]
    )
    member_subsumptions = materialize(
        pairs_with_members.selectExpr("sub", "member AS sup")
    )
    members = disjoint_nodes.select("group_id", "member")
    unsatisfiable_nodes = materialize(
        encoded.nodes.join(unsatisfiable_names, "name").selectExpr("id AS sup")
    )
    violations_by_reason = {
        "disjoint": find_disjointness_violations(
            member_subsumptions.join(individuals, "sub", "left_semi"), ["sub"], members
        ),
        "unsatisfiable": skew_join(
            derivation.pairs, unsatisfiable_nodes, ["sup"], "left_semi"
        ),
        "only": _individuals_with_excluded_values(
            derivation, individuals, member_subsumptions, members
        ),
    }
    violations = union_all(
        *(
            df.selectExpr("sub", f"'{reason}' AS reason")
            for reason, df in violations_by_reason.items()
        )
    )
    return (
        violations.distinct()
        .join(individuals, "sub")
        .selectExpr("s AS individual", "reason")
    )


def _derive_with_clash_nodes(ontology: Ontology, max_passes: int) -> Derivation:
    """Derive class memberships, including those in anonymous nodes needed only to detect contradictions."""
    groups, expressions = run_concurrently(
        ontology.spark, lambda: ontology.groups, lambda: ontology.expressions
    )
    disjoint_groups = groups.where("kind = 'disjoint' AND member_kind != 'literal'")
    disjoint_nodes = union_all(
        disjoint_groups.selectExpr("group_id", "member AS node", "member"),
        ontology.links(v.COMPLEMENT_OF).selectExpr(
            "concat_ws(' ', s, p, o) AS group_id",
            "stack(2, s, concat(' ', s), o, o) AS (node, member)",
        ),
    )
    # A `some` restriction on a functional property implies every `only` restriction that covers it.
    functional_restrictions = skew_join(
        expressions.where("kind = 'only'"),
        ontology.typed(v.FUNCTIONAL, name="prop"),
        ["prop"],
    )

    def build_extra_axioms(normal_form: NormalForm) -> DataFrame:
        return union_all(
            axioms(
                disjoint_nodes,
                axiom(
                    "opposed",
                    f"concat('{_OPPOSITION_GROUP_PREFIX}', group_id)",
                    "node",
                    "member",
                ),
            ),
            axioms(
                normal_form.operands,
                axiom(
                    "only",
                    "expr",
                    "operand",
                    "concat('some ', prop)",
                    when="kind = 'only'",
                ),
            ),
        )

    goals = union_all(
        disjoint_nodes.select("node"), functional_restrictions.select("node")
    )
    return derive_memberships(ontology, max_passes, goals, build_extra_axioms)[1]


def _materialize_check_inputs(derivation: Derivation) -> Derivation:
    """Materialize the inputs the checks reuse: the relevant axioms and the pairs for individuals, fillers and operands."""
    encoded = derivation.encoded
    # Individuals aren't expressions, so their facts are among the `offer` rows with a non-negative node ID.
    axiom_rows = materialize(
        encoded.rows.where(
            "kind IN ('opposed', 'only', 'or') OR (kind = 'offer' AND a >= 0)"
        )
    )
    operands = axiom_rows.where("kind IN ('only', 'or')").selectExpr("b AS sub")
    subjects = union_all(individual_nodes(encoded).select("sub"), operands).distinct()
    return Derivation(
        Encoded(encoded.nodes, axiom_rows),
        materialize(derivation.pairs.join(subjects, "sub", "left_semi")),
    )


def _individuals_with_excluded_values(
    derivation: Derivation,
    individuals: DataFrame,
    member_subsumptions: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Return the individuals, as `sub`, with a fact whose `target` is excluded from the required filler `node`."""
    encoded = derivation.encoded
    memberships = derivation.pairs.join(individuals, "sub", "left_semi")
    restrictions = skew_join(
        memberships, encoded.table("only", "sup", "node", "role"), ["sup"]
    )
    required_types = materialize(
        restrictions.join(
            encoded.table("offer", "sub", "target", "role"), ["sub", "role"]
        ).select("sub", *_QUERY_KEY)
    )
    return skew_join(
        required_types,
        _find_excluded_targets(
            derivation, required_types.select(*_QUERY_KEY), member_subsumptions, members
        ),
        _QUERY_KEY,
        "left_semi",
    )


def _find_excluded_targets(
    derivation: Derivation,
    queries: DataFrame,
    member_subsumptions: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Return the (target, node) queries, including derived ones, whose target is excluded from the node.

    An individual has too many exclusions to enumerate, so queries are only expanded through union operands.
    """
    branches = _union_branches(derivation)
    expanded_queries = propagate_from_sources(
        branches.selectExpr("node AS src", "operand AS dst"), queries
    )

    def get_member_bounds(column: str, side: str) -> DataFrame:
        queried_pairs = skew_join(
            member_subsumptions.toDF(column, "sup"),
            expanded_queries.select(column).distinct(),
            [column],
            "left_semi",
        )
        return add_side_suffix(
            aggregate_member_bounds(queried_pairs, [column], members), side
        )

    clash_candidates = skew_join(
        skew_join(expanded_queries, get_member_bounds("node", "a"), ["node"]),
        get_member_bounds("target", "b"),
        ["target", "group_id"],
    )
    excluded, query_branches = run_concurrently(
        expanded_queries.sparkSession,
        lambda: AppendOnlyTable(
            clash_candidates.where(DISTINCT_MEMBERS_CONDITION)
            .select(*_QUERY_KEY)
            .distinct()
        ),
        lambda: materialize(skew_join(expanded_queries, branches, ["node"])),
    )
    while True:
        flagged_branches = with_match_flag(
            query_branches,
            excluded.rows.toDF("target", "operand"),
            ["target", "operand"],
            "is_barred",
        )
        excluded_unions = aggregate(
            flagged_branches, [*_QUERY_KEY, "choice"], "every(is_barred) AS is_barred"
        ).where("is_barred")
        if (
            excluded.add(
                excluded_unions.select(*_QUERY_KEY)
                .distinct()
                .join(excluded.rows, _QUERY_KEY, "left_anti")
            )
            is None
        ):
            return excluded.rows


def _union_branches(derivation: Derivation) -> DataFrame:
    """Return (node, choice, operand) rows for each union that subsumes a filler or an operand.

    A union is skipped if one of its operands subsumes the node, since that operand alone determines the result.
    This check joins on both union and operand, because a single class may be an operand of most unions.
    """
    encoded = derivation.encoded
    pairs = derivation.pairs
    unions = encoded.table("or", "choice", "operand")
    nodes = (
        encoded.rows.where("kind IN ('only', 'or')").selectExpr("b AS node").distinct()
    )
    superclasses = materialize(
        pairs.selectExpr("sub AS node", "sup AS choice").join(
            nodes, "node", "left_semi"
        )
    )
    subsuming_unions = materialize(
        skew_join(
            superclasses, unions.select("choice").distinct(), ["choice"], "left_semi"
        )
    )
    subsuming_operands = skew_join(
        superclasses.toDF("node", "operand"),
        unions.select("operand").distinct(),
        ["operand"],
        "left_semi",
    )
    redundant_unions = skew_join(subsuming_unions, subsuming_operands, ["node"]).join(
        unions, ["choice", "operand"], "left_semi"
    )
    return materialize(
        skew_join(
            subsuming_unions.join(redundant_unions, ["node", "choice"], "left_anti"),
            unions,
            ["choice"],
        )
    )
