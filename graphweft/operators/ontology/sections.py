"""An ontology that avoids a full triple scan per lookup, for jobs that query dozens of predicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from graphweft import vocabulary as v
from graphweft.functions.iris import BLANK_PREFIX
from graphweft.functions.sql_text import quoted
from graphweft.operators.ontology.model import Ontology
from graphweft.plans.caching import computed_once
from graphweft.plans.scratch import materialize

# Restrictions and list cells make up most of the triples, and are assembled into separate tables.
_STRUCTURE_PREDICATES = (v.FIRST, v.REST, v.ON_PROPERTY, *v.RESTRICTION_KINDS)
_SCHEMA_PREDICATES = (
    v.EQUIVALENT_CLASS,
    v.DISJOINT_WITH,
    v.COMPLEMENT_OF,
    v.SUBPROPERTY_OF,
    v.INVERSE_OF,
    v.DOMAIN,
    v.RANGE,
    *v.LIST_KINDS,
    *v.MEMBER_LISTS,
)
_PROPERTY_CHARACTERISTICS = (
    *v.PROPERTY_TYPES,
    v.FUNCTIONAL,
    v.INVERSE_FUNCTIONAL,
    v.TRANSITIVE,
)


class SectionedOntology(Ontology):
    """Returns the same rows as `Ontology`, but reads from lazily materialized subsets (sections) of the triples.

    Each section is a plain filter, because a write partitioned by predicate would have to sort all triples.
    """

    def links(self, *predicates: str) -> DataFrame:
        if not predicates or set(predicates).intersection(_STRUCTURE_PREDICATES):
            return super().links(*predicates)
        return self._holding(predicates).links(*predicates)

    def facts(self, *predicates: str) -> DataFrame:
        return self._holding(predicates).facts(*predicates)

    def typed(self, *types: str, name: str) -> DataFrame:
        if set(types).issubset(_PROPERTY_CHARACTERISTICS):
            return Ontology(self._schema).typed(*types, name=name)
        return (
            self._declared.toDF(name)
            if types == (v.CLASS,)
            else super().typed(*types, name=name)
        )

    def restriction_nodes(
        self, kinds: Sequence[str] = (), props: Sequence[str] = ()
    ) -> DataFrame:
        nodes = self._restriction_nodes
        if kinds:
            nodes = nodes.where(f"kind IN ({quoted(*kinds)})")
        return nodes.where(f"prop IN ({quoted(*props)})") if props else nodes

    def restrictions(
        self, kinds: Sequence[str] = (), props: Sequence[str] = ()
    ) -> DataFrame:
        return (
            self._existential
            if set(kinds) == {"some"} and not props
            else super().restrictions(kinds, props)
        )

    def _holding(self, predicates: Sequence[str]) -> Ontology:
        """Return an ontology over the smallest disjoint sections that cover `predicates` (all if empty)."""
        if not predicates:
            return Ontology(self._parents, self._others)
        sections = [self._parents] if v.SUBCLASS_OF in predicates else []
        if other_predicates := set(predicates) - {v.SUBCLASS_OF}:
            sections.append(
                self._schema
                if other_predicates.issubset(_SCHEMA_PREDICATES)
                else self._others
            )
        return Ontology(*sections)

    @computed_once
    def _parents(self) -> DataFrame:
        """The subclass links."""
        return materialize(
            self.triples.where(f"o_kind != 'literal' AND p = '{v.SUBCLASS_OF}'")
        )

    @computed_once
    def _others(self) -> DataFrame:
        """All non-subclass links, excluding the structural triples of blank-node restrictions and list cells."""
        is_structure = f"startswith(s, '{BLANK_PREFIX}') AND p IN ({quoted(*_STRUCTURE_PREDICATES)})"
        is_excluded = f"p = '{v.SUBCLASS_OF}' OR ({is_structure})"
        return materialize(
            self.triples.where(f"o_kind != 'literal' AND ({is_excluded}) IS NOT TRUE")
        )

    @computed_once
    def _schema(self) -> DataFrame:
        """The small subset of `_others` that most lookups need: class definitions and property axioms."""
        is_characteristic = (
            f"p = '{v.TYPE}' AND o IN ({quoted(*_PROPERTY_CHARACTERISTICS)})"
        )
        return materialize(
            self._others.where(
                f"p IN ({quoted(*_SCHEMA_PREDICATES)}) OR ({is_characteristic})"
            )
        )

    @computed_once
    def _restriction_nodes(self) -> DataFrame:
        return materialize(super().restriction_nodes())

    @computed_once
    def _declared(self) -> DataFrame:
        return materialize(super().typed(v.CLASS, name="cls"))

    @computed_once
    def _existential(self) -> DataFrame:
        return materialize(super().restrictions(["some"]))
