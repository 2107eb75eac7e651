"""Queries that load ontology documents and read asserted statements from the triple store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graphweft import vocabulary as v
from graphweft.functions.iris import BLANK_PREFIX
from graphweft.jobs import ontologies
from graphweft.operators.ontology import axioms, lists, lookups, patterns, questions
from graphweft.operators.ontology.model import Ontology
from graphweft.plans.frames import union_all
from graphweft.plans.scratch import new_scratch_path
from graphweft.sources.rdfxml import parse_documents
from graphweft.sources.tables import read_table

# Matches classes with an existential restriction on a `hasPart` subproperty, and the filler's superclasses.
PART_PATTERNS = (
    ("?item", v.SUBCLASS_OF, "?r"),
    ("?r", v.TYPE, v.RESTRICTION),
    ("?r", v.ON_PROPERTY, "?prop"),
    ("?prop", v.SUBPROPERTY_OF, v.MENU("hasPart")),
    ("?r", v.OWL("someValuesFrom"), "?filler"),
    ("?filler", v.SUBCLASS_OF, "?parent"),
    ("?parent", v.TYPE, v.CLASS),
)


def read_ontology(spark: SparkSession, data_dir: str) -> Ontology:
    """Read the shared vocabulary and all menu triples as one ontology."""
    return Ontology(
        *(
            read_table(spark, data_dir, name)
            for name in ("core_triples", "menu_triples")
        )
    )


def read_lookups(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the ontology lookup requests of the given kind."""
    return read_table(spark, data_dir, "ontology_lookups").where(
        col("lookup_kind") == kind
    )


def ontology_load(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Load the RDF/XML documents and return their triples, with blank node labels in separate columns."""
    documents = read_table(spark, data_dir, "ontology_docs")
    triples = ontologies.load_documents(
        documents, store_path or new_scratch_path(spark, "ontology")
    )
    is_blank_subject = f"startswith(s, '{BLANK_PREFIX}')"
    return triples.selectExpr(
        "doc_id",
        f"if({is_blank_subject}, NULL, s) AS s",
        "p",
        "if(o_kind = 'blank', NULL, o) AS o",
        "o_kind",
        "lang",
        "datatype",
        f"if({is_blank_subject}, s, NULL) AS s_blank",
        "if(o_kind = 'blank', o, NULL) AS o_blank",
    )


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that fail to parse, each with its rejection reason."""
    return parse_documents(read_table(spark, data_dir, "ontology_docs")).rejected


def ontology_store_merge(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Seed the store with the menus, upsert each from its latest valid document, and report on every graph."""
    store = ontologies.TripleStore(
        spark, store_path or new_scratch_path(spark, "ontology")
    )
    store.seed(read_table(spark, data_dir, "menu_triples"))
    return store.merge(read_table(spark, data_dir, "ontology_docs"))


def ontology_query_run(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Load the documents, run inference, and evaluate the standard graph pattern queries."""
    return ontologies.run_graph_queries(
        read_table(spark, data_dir, "ontology_docs"),
        read_table(spark, data_dir, "core_triples"),
        store_path or new_scratch_path(spark, "ontology"),
    )


def rdf_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered members of every well-formed RDF collection; see `broken_rdf_lists` for the rest."""
    return lists.flatten_lists(read_ontology(spark, data_dir).triples).drop(
        "member_kind"
    )


def broken_rdf_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head nodes of RDF collections that are branching, cyclic or unterminated."""
    ontology = read_ontology(spark, data_dir)
    return lists.find_malformed_lists(ontology.triples, ontology.lists)


def owl_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per restriction node, with the class that asserts it."""
    return axioms.restriction_table(read_ontology(spark, data_dir))


def owl_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested class definitions into one row per operand."""
    return axioms.unfold_definitions(read_ontology(spark, data_dir))


def owl_property_axioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declared property's kind, parents, inverses, domain, range and characteristics."""
    return axioms.property_axioms(read_ontology(spark, data_dir))


def list_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named classes, properties and individuals, with namespace and local name."""
    return axioms.list_entities(read_ontology(spark, data_dir))


def subclass_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all asserted subclass edges, including those to anonymous superclasses."""
    return axioms.subclass_edges(read_ontology(spark, data_dir))


def class_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reflexive, transitive subclass closure of all named classes."""
    return axioms.subclass_closure(read_ontology(spark, data_dir))


def inherit_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each restriction to all subclasses of the class that asserts it."""
    return axioms.inherited_restrictions(read_ontology(spark, data_dir))


def disjointness_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of mutually disjoint classes and of mutually different individuals."""
    return axioms.group_members(read_ontology(spark, data_dir))


def search_iri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities that match each wildcard search pattern."""
    searches = read_lookups(spark, data_dir, "search")
    return lookups.search_iris(read_ontology(spark, data_dir), searches)


def describe_subject(
    spark: SparkSession, data_dir: str, prefixes: lookups.Prefixes = v.PREFIXES
) -> DataFrame:
    """Return all triples of the requested subjects."""
    return lookups.describe(
        read_ontology(spark, data_dir),
        read_lookups(spark, data_dir, "describe"),
        prefixes,
    )


def direct_relatives(
    spark: SparkSession, data_dir: str, prefixes: lookups.Prefixes = v.PREFIXES
) -> DataFrame:
    """Return the asserted subclasses, or superclasses and restrictions, of the requested classes."""
    ontology = read_ontology(spark, data_dir)
    finders = {
        "children": lookups.direct_subclasses,
        "parents": lookups.direct_superclasses,
    }
    results = {
        kind: find(ontology, read_lookups(spark, data_dir, kind), prefixes)
        for kind, find in finders.items()
    }
    return union_all(
        *(
            df.selectExpr(f"'{kind}' AS lookup_kind", "*")
            for kind, df in results.items()
        )
    )


def match_patterns(
    spark: SparkSession,
    data_dir: str,
    where: Sequence[patterns.Pattern] = PART_PATTERNS,
    select: Sequence[str] = ("item", "prop", "parent"),
    distinct: bool = False,
) -> DataFrame:
    """Evaluate a conjunction of triple patterns against the store and return the variable bindings."""
    return patterns.match_patterns(
        read_ontology(spark, data_dir).triples, where, select, distinct
    )


def redundant_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements that are redundant because two others imply them by transitivity."""
    return questions.find_redundant_statements(read_ontology(spark, data_dir))
