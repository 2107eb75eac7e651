"""Catalogue queries over menu items and their components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from graphweft.jobs.ontologies import run_catalog_report
from graphweft.operators.inference.constructs import classify_complement
from graphweft.operators.ontology import itemsets, questions
from graphweft.operators.ontology.catalog import Catalog
from graphweft.plans.frames import run_concurrently
from graphweft.plans.scratch import new_scratch_path
from graphweft.queries.ontology import read_lookups, read_ontology
from graphweft.sources.tables import read_table
from graphweft.vocabulary import MENU

COMPONENT = MENU("Component")
FISH = MENU("FishComponent")
MEAT = MENU("MeatComponent")
VEGETABLE = MENU("VegetableComponent")
CHEESE = MENU("CheeseComponent")
CHEESE_BLEND = MENU("CheeseBlendComponent")
HAS_COMPONENT = MENU("hasComponent")
DESCRIBING_PROPERTIES = (HAS_COMPONENT, MENU("hasBase"), MENU("hasLevel"))


def classes_with_restriction(
    spark: SparkSession, data_dir: str, prop: str = HAS_COMPONENT
) -> DataFrame:
    """Return the classes that declare a restriction of any kind on `prop`."""
    return questions.classes_with_restriction(read_ontology(spark, data_dir), prop)


def items_with_direct_category(
    spark: SparkSession, data_dir: str, category: str = VEGETABLE
) -> DataFrame:
    """Return the items with a component that is a direct subclass of `category`."""
    return questions.classes_with_restriction(
        read_ontology(spark, data_dir), HAS_COMPONENT, category
    )


def items_with_category(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = (FISH, VEGETABLE)
) -> DataFrame:
    """Return the items with a component under each category, along with the matching components."""
    return _load_catalog(spark, data_dir).items_with_category(categories)


def items_by_component_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named items with their hot components; see `components_with_attribute` for all hot components."""
    return (
        _load_catalog(spark, data_dir)
        .items_at_level(MENU("Hot"))
        .toDF("item", "hot_components")
    )


def components_with_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hot components, whether or not an item uses them."""
    return _load_catalog(spark, data_dir).components_at_level(MENU("Hot"))


def items_with_min_category(
    spark: SparkSession,
    data_dir: str,
    category: str = CHEESE,
    minimum: int = 2,
    blend: str = CHEESE_BLEND,
) -> DataFrame:
    """Return the named items with a `blend` or at least `minimum` components in `category` (default: two cheeses)."""
    items = _load_catalog(spark, data_dir).items_with_min_category(
        category, minimum, blend
    )
    return items.withColumnRenamed("n_components", "n_cheeses")


def group_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group classes by their first country of origin."""
    return _load_catalog(spark, data_dir).group_by_origin()


def class_property_values(
    spark: SparkSession, data_dir: str, props: Sequence[str] = DESCRIBING_PROPERTIES
) -> DataFrame:
    """Return each class's declared and inherited values for `props` (default: components, bases and levels)."""
    return _load_catalog(spark, data_dir).property_values(props)


def items_with_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that list each component requested in the `with_component` lookups."""
    requested_components = read_lookups(spark, data_dir, "with_component")
    return _load_catalog(spark, data_dir).items_with_component(requested_components)


def members_by_category(
    spark: SparkSession, data_dir: str, root: str = COMPONENT
) -> DataFrame:
    """Return all component classes, grouped by their top-level category."""
    return _load_catalog(spark, data_dir).members_by_category(root)


def items_without_component(
    spark: SparkSession, data_dir: str, banned: str = FISH
) -> DataFrame:
    """Return the named items that don't list the `banned` component, directly or through its subclasses."""
    return _load_catalog(spark, data_dir).items_without_component(banned)


def items_per_category(
    spark: SparkSession, data_dir: str, root: str = COMPONENT
) -> DataFrame:
    """Count the named items that use each component category."""
    return _load_catalog(spark, data_dir).items_per_category(root)


def component_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each unordered pair of components co-occurs in an item."""
    return _load_catalog(spark, data_dir).component_pairs()


def frequent_component_sets(
    spark: SparkSession, data_dir: str, min_items: int = 2, min_share: float = 0.01
) -> DataFrame:
    """Return the frequent itemsets of components, of any size."""
    components = _load_catalog(spark, data_dir).components
    return itemsets.frequent_component_sets(components, min_items, min_share)


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full menu: every named item with its name, heat level, origin and components."""
    return _load_catalog(spark, data_dir).menu()


def item_catalog_restricted(
    spark: SparkSession, data_dir: str, banned: Sequence[str] = (FISH, MEAT)
) -> DataFrame:
    """Return the menu items that provably contain no `banned` component (default: the vegetarian menu)."""
    catalog = _load_catalog(spark, data_dir)
    menu, classifications = run_concurrently(
        spark,
        catalog.menu,
        lambda: classify_complement(
            catalog.ontology, MENU("Item"), HAS_COMPONENT, banned
        ),
    )
    return menu.join(classifications.where("verdict = 'yes'"), "item", "left_semi")


def catalog_exercises_run(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Load the ontology documents, run inference, and evaluate the ten catalogue queries on the result."""
    return run_catalog_report(
        read_table(spark, data_dir, "ontology_docs"),
        read_table(spark, data_dir, "core_triples"),
        store_path or new_scratch_path(spark, "ontology"),
    )


def _load_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(read_ontology(spark, data_dir))
