"""Inference queries over the triple store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from graphweft.jobs import ontologies
from graphweft.jobs.hierarchy_store import HierarchyStore
from graphweft.operators.inference import (
    consistency,
    constructs,
    contradictions,
    existential,
    facts,
)
from graphweft.operators.inference.extended import ExtendedReasoner
from graphweft.operators.inference.subsumption import Reasoner
from graphweft.operators.ontology.sections import SectionedOntology
from graphweft.plans.frames import run_concurrently
from graphweft.plans.scratch import new_scratch_path
from graphweft.queries.catalog import FISH, MEAT
from graphweft.queries.ontology import read_ontology
from graphweft.sources.tables import read_table
from graphweft.vocabulary import MENU, PREFIXES

HOT_NAMED_ITEM_ROOTS = (MENU("HotItem"), MENU("NamedItem"))
# The default prefixes plus an alias for the menu namespace.
CALLER_PREFIXES = PREFIXES | {"zz": str(MENU)}


def class_subsumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all asserted and inferred subclass relations between declared classes."""
    return Reasoner(read_ontology(spark, data_dir)).subsumptions()


def class_intersection(
    spark: SparkSession,
    data_dir: str,
    roots: Sequence[str] = HOT_NAMED_ITEM_ROOTS,
    hierarchy_path: str | None = None,
) -> DataFrame:
    """Return the common subclasses of all `roots` in the inferred hierarchy (by default, hot named items).

    Inference is limited to what the roots require. If `hierarchy_path` points to the output of
    `materialize_hierarchy`, the stored hierarchy is read and no inference runs.
    """
    if hierarchy_path:
        return ontologies.read_inferred(spark, hierarchy_path).below_all(roots)
    return Reasoner(read_ontology(spark, data_dir)).below_all(roots)


def equivalent_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes inferred to be equivalent."""
    return Reasoner(read_ontology(spark, data_dir)).equivalents()


def materialize_hierarchy(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Run the reasoner once and store each class's direct parents, equivalents and contradictions."""
    ontology = read_ontology(spark, data_dir)
    reasoner = Reasoner(SectionedOntology(ontology.triples))
    return ontologies.materialize_hierarchy(
        reasoner, store_path or new_scratch_path(spark, "ontology")
    )


def hierarchy_refresh(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Refresh the stored hierarchy from the fetched documents and return the changed rows.

    The menu triples and their hierarchy are written first if they don't already exist at `store_path`.
    """
    path = store_path or new_scratch_path(spark, "ontology")
    tasks = [
        lambda: ontologies.TripleStore(spark, path).seed(
            read_table(spark, data_dir, "menu_triples")
        )
    ]
    if not HierarchyStore(spark, path).exists():
        tasks.append(lambda: materialize_hierarchy(spark, data_dir, path))
    run_concurrently(spark, *tasks)
    documents, vocabulary = (
        read_table(spark, data_dir, name) for name in ("ontology_docs", "core_triples")
    )
    return ontologies.refresh_hierarchy(documents, vocabulary, path)


def stored_hierarchy_answers(
    spark: SparkSession,
    data_dir: str,
    prefixes: Mapping[str, str] = CALLER_PREFIXES,
    store_path: str | None = None,
) -> DataFrame:
    """Look up all inferred descendants and ancestors of the requested classes in the stored hierarchy.

    The hierarchy is materialized first if it doesn't already exist at `store_path`.
    """
    path = store_path or new_scratch_path(spark, "ontology")
    lookups = read_table(spark, data_dir, "ontology_lookups")
    if not HierarchyStore(spark, path).exists():
        materialize_hierarchy(spark, data_dir, path)
    return ontologies.find_relatives(path, lookups, prefixes)


def materialize_facts(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Infer and store the facts and types of all individuals, applying all rules to a fixpoint."""
    ontology = read_ontology(spark, data_dir)
    return ontologies.materialize_facts(
        ontology, store_path or new_scratch_path(spark, "ontology")
    )


def merge_individuals(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Merge individuals equated by single-valued properties under one canonical IRI, and report conflicts."""
    return ontologies.merge_individuals(
        read_ontology(spark, data_dir),
        store_path or new_scratch_path(spark, "ontology"),
    )


def inconsistent_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individuals whose asserted and inferred types contradict the ontology, with each reason."""
    return consistency.inconsistent_individuals(read_ontology(spark, data_dir))


def classify_all_constructs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the class hierarchy with added support for complements, cardinalities, enumerations and inverses."""
    return ExtendedReasoner(read_ontology(spark, data_dir)).taxonomy()


def classify_existential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify classes under definitions built from intersections, `someValuesFrom` and `hasValue`."""
    return existential.classify_existential(read_ontology(spark, data_dir))


def classify_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify classes under the unions that cover them, and unions under their members' common superclasses."""
    return constructs.classify_union(read_ontology(spark, data_dir))


def classify_universal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify classes under definitions that use universal (`allValuesFrom`) restrictions."""
    return constructs.classify_universal(read_ontology(spark, data_dir))


def classify_complement(
    spark: SparkSession, data_dir: str, banned: Sequence[str] = (FISH, MEAT)
) -> DataFrame:
    """Return whether each item is free of the banned components: yes, no or unknown."""
    ontology = read_ontology(spark, data_dir)
    return constructs.classify_complement(
        ontology, MENU("Item"), MENU("hasComponent"), banned
    )


def classify_min_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify classes under definitions that require at least n provably distinct fillers."""
    return constructs.classify_min_cardinality(read_ontology(spark, data_dir))


def unsatisfiable_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes that cannot have any instances, each with the reason."""
    return contradictions.unsatisfiable_classes(read_ontology(spark, data_dir))


def infer_domain_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer types and superclasses from property domains and ranges."""
    return facts.infer_domain_range(read_ontology(spark, data_dir))


def infer_subproperty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate facts and existential (`someValuesFrom`) restrictions to superproperties."""
    return facts.infer_subproperty(read_ontology(spark, data_dir))


def infer_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the reversed facts entailed by inverse properties."""
    return facts.infer_inverse(read_ontology(spark, data_dir))


def infer_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closure of each transitive property, such as location and part-of relations."""
    return facts.infer_transitive(read_ontology(spark, data_dir))


def functional_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multiple values on single-valued properties, labelled as conflicts or aliases of one individual."""
    return facts.functional_conflicts(read_ontology(spark, data_dir))


def individual_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all types of each individual, including those inferred from the hierarchy and enumerations."""
    return facts.individual_types(read_ontology(spark, data_dir))
