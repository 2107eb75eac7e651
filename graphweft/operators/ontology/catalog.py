"""Catalog queries over items, such as dishes, and their components, such as ingredients.

Both are classes. An item's components are the named fillers of its directly asserted
`hasComponent some` restrictions; only `property_values` and `menu` also include inherited ones.
Queries use the closed-world assumption: anything not asserted is treated as absent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from graphweft.functions.iris import pair_key
from graphweft.functions.sql_text import ascii_lower, quoted
from graphweft.operators.ontology.hierarchy import Hierarchy
from graphweft.operators.ontology.lookups import resolve_terms
from graphweft.operators.ontology.model import Ontology
from graphweft.plans.caching import computed_once
from graphweft.plans.frames import (
    aggregate,
    create_names_table,
    skew_join,
    run_concurrently,
    union_all,
    with_group_total,
    with_match_flag,
)
from graphweft.plans.pairs import unordered_pairs
from graphweft.plans.scratch import materialize
from graphweft.vocabulary import LABEL, MENU, Terms

# Heat levels, ordered from mildest to hottest.
LEVELS = ("Gentle", "Warm", "Hot")


class Catalog:
    """Catalog queries over one ontology, using the menu vocabulary in `terms`.

    Subclass lookups use the asserted hierarchy unless an inferred `hierarchy` is given. Each query
    extracts the restrictions it needs, unless the ontology's stored `restrictions` are passed in for reuse.
    """

    def __init__(
        self,
        ontology: Ontology,
        hierarchy: Hierarchy | None = None,
        terms: Terms = MENU,
        restrictions: DataFrame | None = None,
    ):
        self.ontology = ontology
        self.terms = terms
        self._restrictions = restrictions
        self.hierarchy = hierarchy or ontology.classes

    @computed_once
    def components(self) -> DataFrame:
        """The distinct (item, component) pairs."""
        return materialize(
            self._fillers(self.terms("hasComponent")).toDF("item", "component")
        )

    def items_with_component(self, lookups: DataFrame) -> DataFrame:
        """Return (component, item) pairs for the components in the `term` column, excluding subclasses."""
        requested_components = resolve_terms(lookups, "component")
        return skew_join(
            self.components, requested_components, ["component"], "left_semi"
        )

    def items_with_category(self, categories: Sequence[str]) -> DataFrame:
        """Return each item's components per category; `direct` is true if any is an asserted direct subclass."""
        members = self._under(*categories).toDF("category", "component")
        children = self.ontology.classes.steps.where(f"sup IN ({quoted(*categories)})")
        flagged = with_match_flag(
            members, children.toDF("component", "category"), members.columns, "direct"
        )
        return aggregate(
            self.components.join(flagged, "component"),
            ["category", "item"],
            "sort_array(collect_list(component)) AS components",
            "count(*) AS n_components",
            "any(direct) AS direct",
        )

    def components_at_level(self, level: str) -> DataFrame:
        """Return every `component` that directly asserts the given heat level, including unused ones."""
        return self._at_level(level, self.hierarchy.under(self.terms("Component")))

    def items_at_level(self, level: str) -> DataFrame:
        """Return (item, components) for named items with components at the given heat level."""
        members = self._under(self.terms("Component"), self.terms("NamedItem"))
        matching = self._of_named_items(members).join(
            self._at_level(level, members), "component", "left_semi"
        )
        return aggregate(
            matching, ["item"], "sort_array(collect_list(component)) AS components"
        )

    def items_with_min_category(
        self, category: str, min_count: int, blend: str
    ) -> DataFrame:
        """Return named items with at least `min_count` components in a category, or with the `blend` component."""
        counts = self._count_in_category(category, blend).toDF(
            "item", "n_components", "has_blend"
        )
        return counts.where(f"n_components >= {min_count} OR has_blend")

    def items_without_component(self, excluded: str) -> DataFrame:
        """Return named items that have components but not `excluded`, flagging those also free of its subclasses."""
        allowed_items = self._count_in_category(excluded, excluded).where(
            "NOT has_special"
        )
        return allowed_items.selectExpr(
            "item", "n_components = 0 AS free_of_subclasses"
        )

    def members_by_category(self, root: str) -> DataFrame:
        """Return (category, member, n_members) for each asserted child of `root` and its descendants."""
        members = self.hierarchy.descendants(self._categories(root)).toDF(
            "category", "member"
        )
        return with_group_total(members, ["category"], "count(*) AS n_members")

    def items_per_category(self, root: str) -> DataFrame:
        """Count the named items with a component in each category (each asserted child of `root`)."""
        categories = self._categories(root)
        named_item_root = create_names_table(
            self.ontology.spark, "root", self.terms("NamedItem")
        )
        members = self._descendants(union_all(categories, named_item_root).distinct())
        item_categories = self._of_named_items(members).join(
            members.toDF("root", "component"), "component"
        )
        counts = aggregate(item_categories, ["root"], "count(DISTINCT item) AS n_items")
        return (
            categories.join(counts, "root", "left")
            .fillna(0)
            .toDF("category", "n_items")
        )

    def group_by_origin(self) -> DataFrame:
        """Return each class's sorted asserted origins, its first origin, and the class count for that origin."""
        origins = aggregate(
            self._fillers(self.terms("hasOrigin"), "value"),
            ["cls"],
            "min(filler) AS origin",
            "sort_array(collect_list(filler)) AS origins",
        )
        grouped = with_group_total(
            materialize(origins), ["origin"], "count(*) AS group_size"
        )
        return grouped.select(*origins.columns, "group_size")

    def property_values(self, props: Sequence[str], inherit: bool = True) -> DataFrame:
        """Return (cls, prop, filler, inherited) for the named fillers of `some` and `value` restrictions."""
        asserted = self._with_named_filler(["some", "value"], props)
        with_distance = (
            self.hierarchy.inherit(asserted)
            if inherit
            else asserted.withColumn("distance", lit(0))
        )
        return aggregate(
            with_distance, ["cls", "prop", "filler"], "min(distance) > 0 AS inherited"
        )

    def component_pairs(self) -> DataFrame:
        """Count component co-occurrences within items, keyed by the two local names joined with `+`."""
        pairs = unordered_pairs(self.components, ["item"], "component")
        pair_keys = pairs.select(
            pair_key("component_a", "component_b").alias("pair_key")
        )
        return aggregate(pair_keys, ["pair_key"], "count(*) AS n")

    def menu(self, lang: str = "en") -> DataFrame:
        """Return every named item with its name, heat level, origin and components, including inherited values."""
        component_prop, level_prop, origin_prop = map(
            self.terms, ("hasComponent", "hasLevel", "hasOrigin")
        )
        asserted = self._with_named_filler(
            ["some", "value"], [component_prop, level_prop, origin_prop]
        )
        closure, asserted = run_concurrently(
            self.ontology.spark,
            lambda: self.hierarchy.closure,
            lambda: materialize(asserted),
        )

        def get_fillers(prop: str, kind: str) -> DataFrame:
            matching = asserted.where(f"prop = {quoted(prop)} AND kind = '{kind}'")
            return self.hierarchy.inherit(matching).select("cls", "filler")

        levels_expr = f"array({quoted(*map(self.terms, LEVELS))})"
        heat_ranks = aggregate(
            get_fillers(level_prop, "some").toDF("component", "level"),
            ["component"],
            f"nullif(max(array_position({levels_expr}, level)), 0) AS heat",
        )
        labels = self.ontology.triples.where(
            f"p = '{LABEL}' AND o_kind = 'literal' AND {ascii_lower('lang')} = {quoted(lang.lower())}"
        )
        items = closure.where(f"sup = {quoted(self.terms('NamedItem'))}")
        item_components = get_fillers(component_prop, "some").toDF("item", "component")
        # Union all item attributes so that they are aggregated in a single shuffle.
        attributes = union_all(
            items.selectExpr("sub AS item", "true AS listed"),
            labels.selectExpr("s AS item", "o AS name"),
            get_fillers(origin_prop, "value").toDF("item", "origin"),
            skew_join(item_components, heat_ranks, ["component"], "left"),
            pad=True,
        )
        entries = aggregate(
            attributes,
            ["item"],
            "coalesce(min(name), substring_index(item, '#', -1)) AS name",
            f"get({levels_expr}, INT(max(heat)) - 1) AS level",
            "min(origin) AS origin",
            "sort_array(collect_set(component)) AS components",
            "any(listed) AS listed",
        )
        return entries.where("listed").drop("listed")

    def _with_named_filler(
        self, kinds: Sequence[str], props: Sequence[str]
    ) -> DataFrame:
        if self._restrictions is None:
            return self.ontology.restrictions(kinds, props).where("filler_kind = 'iri'")
        prop_filter = f" AND prop IN ({quoted(*props)})" if props else ""
        return self._restrictions.where(
            f"filler_kind = 'iri' AND kind IN ({quoted(*kinds)}){prop_filter}"
        )

    def _fillers(self, prop: str, kind: str = "some") -> DataFrame:
        if self._restrictions is None:
            return self.ontology.fillers(prop, kind)
        return self._with_named_filler([kind], [prop]).select("cls", "filler")

    def _descendants(self, roots: DataFrame) -> DataFrame:
        """Return (root, member) pairs for `roots`, materializing `components` concurrently."""
        members, _ = run_concurrently(
            self.ontology.spark,
            lambda: self.hierarchy.descendants(roots),
            lambda: self.components,
        )
        return members

    def _under(self, *roots: str) -> DataFrame:
        return self._descendants(
            create_names_table(self.ontology.spark, "root", *roots)
        )

    def _categories(self, root: str) -> DataFrame:
        children = self.ontology.classes.steps.where(f"sup = {quoted(root)}")
        return children.selectExpr("sub AS root").distinct()

    def _of_named_items(self, members: DataFrame) -> DataFrame:
        named_items = _members_under_root(members, self.terms("NamedItem"), "item")
        return self.components.join(named_items, "item", "left_semi")

    def _at_level(self, level: str, members: DataFrame) -> DataFrame:
        classes_at_level = self._fillers(self.terms("hasLevel")).where(
            f"filler = {quoted(level)}"
        )
        return _members_under_root(members, self.terms("Component"), "component").join(
            classes_at_level.selectExpr("cls AS component"), "component", "left_semi"
        )

    def _count_in_category(self, category: str, target_component: str) -> DataFrame:
        """For each named item with components, count those in `category` and flag if it has `target_component`."""
        members = self._under(category, self.terms("NamedItem"))
        flagged = with_match_flag(
            self._of_named_items(members),
            _members_under_root(members, category, "component"),
            ["component"],
            "in_category",
        )
        return aggregate(
            flagged,
            ["item"],
            "count_if(in_category) AS n_components",
            f"any(component = {quoted(target_component)}) AS has_special",
        )


def _members_under_root(members: DataFrame, root: str, output_column: str) -> DataFrame:
    return members.where(f"root = {quoted(root)}").selectExpr(
        f"member AS {output_column}"
    )
