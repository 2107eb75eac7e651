"""Ontology model that exposes RDF triples as tables of axioms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from graphweft.functions.iris import BLANK_PREFIX, is_named
from graphweft.functions.sql_text import lookup, quoted
from graphweft.operators.ontology.hierarchy import Hierarchy
from graphweft.operators.ontology.lists import flatten_lists
from graphweft.plans.caching import computed_once
from graphweft.plans.frames import aggregate, skew_join, union_all
from graphweft.plans.scratch import materialize, materialize_result
from graphweft.vocabulary import (
    COMPLEMENT_OF,
    DISJOINT_WITH,
    GROUP_KINDS,
    LIST_KINDS,
    MEMBER_LISTS,
    ON_PROPERTY,
    RESTRICTION_KINDS,
    SUBCLASS_OF,
    SUBPROPERTY_OF,
    TYPE,
)

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "lang", "datatype"]


def links_to_triples(links: DataFrame) -> DataFrame:
    """Convert (s, p, o) rows with non-literal objects to the full triple schema."""
    return links.selectExpr(
        "s",
        "p",
        "o",
        f"if(startswith(o, '{BLANK_PREFIX}'), 'blank', 'iri') AS o_kind",
        "STRING(NULL) AS lang",
        "STRING(NULL) AS datatype",
    )


class Ontology:
    """The union of one or more triple tables. Expensive derived tables are computed once and cached."""

    def __init__(self, *tables: DataFrame):
        self.triples = union_all(*(table.select(*TRIPLE_COLUMNS) for table in tables))
        self.spark = self.triples.sparkSession

    def links(self, *predicates: str) -> DataFrame:
        """Return (s, p, o) rows with non-literal objects, optionally filtered by predicate; not deduplicated."""
        predicate_filter = f" AND p IN ({quoted(*predicates)})" if predicates else ""
        return self.triples.where(f"o_kind != 'literal'{predicate_filter}").select(
            "s", "p", "o"
        )

    def facts(self, *predicates: str) -> DataFrame:
        """Return the `links` whose subject and object are both IRIs."""
        predicate_filter = f" AND p IN ({quoted(*predicates)})" if predicates else ""
        return (
            self.triples.where(f"o_kind = 'iri'{predicate_filter}")
            .where(is_named("s"))
            .select("s", "p", "o")
        )

    def typed(self, *types: str, name: str) -> DataFrame:
        """Return the distinct IRIs that have any of the given types, in a column called `name`."""
        return (
            self.facts(TYPE)
            .where(f"o IN ({quoted(*types)})")
            .selectExpr(f"s AS {name}")
            .distinct()
        )

    @computed_once
    def classes(self) -> Hierarchy:
        """The asserted hierarchy of named classes."""
        return Hierarchy(self.facts(SUBCLASS_OF).selectExpr("s AS sub", "o AS sup"))

    @computed_once
    def properties(self) -> Hierarchy:
        """The asserted property hierarchy."""
        return Hierarchy(self.links(SUBPROPERTY_OF).selectExpr("s AS sub", "o AS sup"))

    @computed_once
    def lists(self) -> DataFrame:
        """The members of all well-formed lists, as (list_id, pos, member, member_kind)."""
        return materialize_result(self.spark, lambda: flatten_lists(self.triples))

    def listed_by(self, *predicates: str) -> DataFrame:
        """Join `lists` to each `node` that references a list through one of the given predicates (`p`)."""
        list_refs = (
            self.links(*predicates)
            .selectExpr("s AS node", "p", "o AS list_id")
            .distinct()
        )
        return list_refs.join(self.lists, "list_id")

    def restriction_nodes(
        self, kinds: Sequence[str] = (), props: Sequence[str] = ()
    ) -> DataFrame:
        """Return restrictions as (node, prop, kind, filler, filler_kind, filler_tag), optionally filtered.

        `filler_tag` distinguishes literals with the same text. Nodes without a property or a filler
        are omitted.
        """
        predicates = [
            iri for iri, kind in RESTRICTION_KINDS.items() if kind in kinds or not kinds
        ]
        prop_filter = f"p = '{ON_PROPERTY}' AND o_kind != 'literal'"
        if props:
            prop_filter += f" AND o IN ({quoted(*props)})"
        filler_expr = (
            f"struct({lookup('p', RESTRICTION_KINDS)} AS kind, o AS filler, o_kind AS filler_kind, "
            "concat_ws('', '@' || lang, '^^' || datatype) AS filler_tag)"
        )
        # An OWL restriction has one property and one filler, so the collected sets stay small.
        grouped = aggregate(
            self.triples.where(f"({prop_filter}) OR p IN ({quoted(*predicates)})"),
            ["s"],
            f"collect_set(o) FILTER (WHERE p = '{ON_PROPERTY}') AS props",
            f"collect_set({filler_expr}) FILTER (WHERE p != '{ON_PROPERTY}') AS fillers",
        )
        return grouped.selectExpr(
            "s AS node", "explode(props) AS prop", "inline(fillers)"
        )

    def restrictions(
        self, kinds: Sequence[str] = (), props: Sequence[str] = ()
    ) -> DataFrame:
        """Return the distinct (cls, prop, kind, filler, filler_kind) asserted directly on named classes."""
        return self._stated(self.restriction_nodes(kinds, props).drop("filler_tag"))

    def all_restrictions(self) -> DataFrame:
        """Materialize all `restrictions`. Reuses `expressions`, so this is cheap when a reasoner also runs."""
        nodes = self.expressions.where("prop IS NOT NULL").selectExpr(
            "node", "prop", "kind", "operand AS filler", "operand_kind AS filler_kind"
        )
        return materialize(self._stated(nodes))

    def fillers(self, prop: str, kind: str = "some") -> DataFrame:
        """Return the distinct (cls, filler) pairs of asserted restrictions on `prop` with a named filler."""
        return (
            self.restrictions([kind], [prop])
            .where("filler_kind = 'iri'")
            .select("cls", "filler")
        )

    @computed_once
    def expressions(self) -> DataFrame:
        """One row per operand of every class expression.

        Columns are node, kind, prop, pos, operand, operand_kind and `part`, which distinguishes
        multiple expressions defined on the same node.
        """
        null_prop = "CAST(NULL AS STRING) AS prop"
        list_operands = self.listed_by(*LIST_KINDS).selectExpr(
            "node",
            f"{lookup('p', LIST_KINDS)} AS kind",
            null_prop,
            "pos",
            "member AS operand",
            "member_kind AS operand_kind",
            "list_id AS part",
        )
        restriction_operands = self.restriction_nodes().selectExpr(
            "node",
            "kind",
            "prop",
            "0 AS pos",
            "filler AS operand",
            "filler_kind AS operand_kind",
            "concat_ws(' ', filler_kind, filler_tag, filler) AS part",
        )
        complement_operands = self.triples.where(f"p = '{COMPLEMENT_OF}'").selectExpr(
            "s AS node",
            "'not' AS kind",
            null_prop,
            "0 AS pos",
            "o AS operand",
            "o_kind AS operand_kind",
            "concat_ws(' ', o_kind, o) AS part",
        )
        return materialize(
            union_all(
                list_operands, restriction_operands, complement_operands.distinct()
            )
        )

    @computed_once
    def groups(self) -> DataFrame:
        """Groups of `disjoint` classes and `different` individuals.

        Columns are kind, group_id, member and member_kind. A disjoint pair is keyed by its two
        sorted IRIs, so asserting it in both directions yields a single group.
        """
        declarations = self.links(TYPE).where(f"o IN ({quoted(*GROUP_KINDS)})")
        list_groups = (
            declarations.selectExpr(f"{lookup('o', GROUP_KINDS)} AS kind", "s AS node")
            .distinct()
            .join(self.listed_by(*MEMBER_LISTS), "node")
            .selectExpr("kind", "node AS group_id", "member", "member_kind")
        )
        pair_groups = self.facts(DISJOINT_WITH).selectExpr(
            "'disjoint' AS kind",
            "concat_ws(' ', least(s, o), greatest(s, o)) AS group_id",
            "explode(array(s, o)) AS member",
            "'iri' AS member_kind",
        )
        return materialize(union_all(list_groups, pair_groups).distinct())

    def _stated(self, nodes: DataFrame) -> DataFrame:
        subclass_edges = (
            self.links(SUBCLASS_OF)
            .where(is_named("s"))
            .selectExpr("s AS cls", "o AS node")
        )
        return skew_join(subclass_edges, nodes, ["node"]).drop("node").distinct()
