"""Disjointness checks on groups of mutually disjoint classes, without expanding the groups into pairs.

Two classes are disjoint if they are subclasses of different members of the same group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from graphweft.functions.sql_text import set_fingerprint
from graphweft.operators.ontology.model import Ontology
from graphweft.plans.cliques import with_clique
from graphweft.plans.frames import aggregate, skew_join, union_all, with_group_total
from graphweft.plans.pairs import Pairing
from graphweft.plans.scratch import materialize, materialize_measured

# True if two sets of member bounds in the same group, suffixed _a and _b, include different members.
DISTINCT_MEMBERS_CONDITION = "(low_a != high_b OR high_a != low_b)"


def disjoint_members(ontology: Ontology) -> DataFrame:
    """Return (group_id, member) rows for the named classes in each disjointness group."""
    named_members = ontology.groups.where("kind = 'disjoint' AND member_kind = 'iri'")
    return named_members.select("group_id", "member")


def aggregate_member_bounds(
    ancestors: DataFrame, keys: Sequence[str], members: DataFrame
) -> DataFrame:
    """Aggregate (*keys, sup) rows to the min (`low`) and max (`high`) matching member per key and group."""
    matched = ancestors.join(members.toDF("group_id", "sup"), "sup")
    return aggregate(
        matched, [*keys, "group_id"], "min(sup) AS low", "max(sup) AS high"
    )


def add_side_suffix(member_bounds: DataFrame, side: str, *columns: str) -> DataFrame:
    """Append the join-side suffix `_a` or `_b` to `low`, `high` and the given columns."""
    return member_bounds.withColumnsRenamed(
        {name: f"{name}_{side}" for name in ("low", "high", *columns)}
    )


def find_disjointness_violations(
    ancestors: DataFrame, keys: Sequence[str], members: DataFrame
) -> DataFrame:
    """Return the distinct keys whose (*keys, sup) rows include two members of the same group.

    A widely used class can belong to many groups. To limit join fan-out, each group's most shared
    member (its hub) is looked up only for keys that already matched another member.
    """
    group_counts = with_group_total(members, ["member"], "count(*) AS n_groups")
    hubs = aggregate(
        group_counts, ["group_id"], "max_by(member, struct(n_groups, member)) AS hub"
    )
    non_hub_members = skew_join(members, hubs, ["group_id"]).where("member != hub")
    matches = aggregate(
        ancestors.join(non_hub_members.withColumnRenamed("member", "sup"), "sup"),
        [*keys, "group_id", "hub"],
        "min(sup) != max(sup) AS twice",
    )
    hub_lookup = ancestors.selectExpr(*keys, "sup AS hub", "true AS at_hub")
    return (
        matches.join(hub_lookup, [*keys, "hub"], "left")
        .where("twice OR at_hub")
        .select(*keys)
        .distinct()
    )


def keys_with_disjoint_fillers(
    fillers: DataFrame, keys: Sequence[str], member_bounds: DataFrame
) -> DataFrame:
    """Return the distinct keys with `n` pairwise disjoint fillers, where `n` is one of the `keys` columns.

    `fillers` holds distinct (*keys, filler) rows and `member_bounds` their `aggregate_member_bounds` result.
    This is a clique search, so it is avoided where possible: fillers with identical bounds are merged,
    and a key qualifies immediately if its fillers cover `n` members of a single group. The remaining keys
    are searched individually, pruned by a graph colouring bound.
    """
    merged = with_group_total(
        _merge_equivalent_fillers(fillers, keys, member_bounds),
        keys,
        "sum(weight) AS available",
    )
    merged = materialize(merged.where("available >= n").drop("available"))
    filler_bounds = merged.join(member_bounds, "filler")
    member_counts = aggregate(
        filler_bounds, [*keys, "group_id"], "count(DISTINCT low) AS weight"
    )
    resolved_keys = materialize(
        union_all(
            *(df.where("weight >= n").select(*keys) for df in (merged, member_counts))
        ).distinct()
    )

    unresolved = materialize(filler_bounds.join(resolved_keys, list(keys), "left_anti"))
    sides = (add_side_suffix(unresolved, side, "filler", "weight") for side in "ab")
    edges = (
        Pairing(*sides, [*keys, "group_id"])
        .pairs()
        .where(f"filler_a < filler_b AND {DISTINCT_MEMBERS_CONDITION}")
    )
    nodes, n_nodes = materialize_measured(
        aggregate(
            edges.selectExpr(
                *keys,
                "stack(2, filler_a, weight_a, filler_b, filler_b, weight_b, NULL) "
                "AS (node, weight, partner)",
            ),
            [*keys, "node", "weight"],
            "collect_set(partner) AS linked",
        )
    )
    return (
        union_all(resolved_keys, materialize(with_clique(nodes, keys, "n")))
        if n_nodes
        else resolved_keys
    )


def _merge_equivalent_fillers(
    fillers: DataFrame, keys: Sequence[str], member_bounds: DataFrame
) -> DataFrame:
    """Deduplicate fillers with identical member bounds; `weight` is how many of them count as pairwise disjoint."""
    profiles = aggregate(
        member_bounds,
        ["filler"],
        f"{set_fingerprint('group_id, low, high')} AS profile",
        "any(low != high) AS self_disjoint",
    )
    representatives = materialize(
        with_group_total(profiles, ["profile"], "min(filler) AS kind").drop("profile")
    )
    return aggregate(
        skew_join(fillers, representatives, ["filler"], "left"),
        [*keys, "kind"],
        "min(filler) AS filler",
        "if(any(self_disjoint), count(*), 1) AS weight",
    ).drop("kind")
