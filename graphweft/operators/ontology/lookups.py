"""Batch term lookups against an ontology, driven by a DataFrame with a `term` column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweft.functions.iris import expand_prefix, is_blank, wildcard_to_like
from graphweft.functions.sql_text import quoted
from graphweft.operators.ontology.model import Ontology
from graphweft.plans.frames import aggregate, skew_join
from graphweft.vocabulary import PREFIXES, SUBCLASS_OF, TYPE

Prefixes = Mapping[str, str]

# Up to this many search patterns are inlined into a single scan; larger sets use an n-gram index join.
MAX_INLINE_PATTERNS = 64
_GRAM_LENGTH = 3


def resolve_terms(
    lookups: DataFrame, name: str, prefixes: Prefixes = PREFIXES
) -> DataFrame:
    """Expand prefixed names and return the distinct non-null terms in a column called `name`."""
    terms = lookups.where("term IS NOT NULL").select(
        expand_prefix("term", prefixes).alias(name)
    )
    return terms.distinct()


def describe(
    ontology: Ontology, lookups: DataFrame, prefixes: Prefixes = PREFIXES
) -> DataFrame:
    """Return the distinct triples whose subject is one of the lookup terms."""
    return skew_join(
        ontology.triples, resolve_terms(lookups, "s", prefixes), ["s"], "left_semi"
    ).distinct()


def direct_subclasses(
    ontology: Ontology, lookups: DataFrame, prefixes: Prefixes = PREFIXES
) -> DataFrame:
    """Return the asserted direct subclasses of the terms as (cls, relative, anonymous)."""
    return _lookup_relatives(
        ontology.links(SUBCLASS_OF).selectExpr("o AS cls", "s AS relative"),
        lookups,
        prefixes,
    )


def direct_superclasses(
    ontology: Ontology, lookups: DataFrame, prefixes: Prefixes = PREFIXES
) -> DataFrame:
    """Return the terms' asserted direct superclasses and restriction nodes as (cls, relative, anonymous)."""
    return _lookup_relatives(
        ontology.links(SUBCLASS_OF).selectExpr("s AS cls", "o AS relative"),
        lookups,
        prefixes,
    )


def search_iris(ontology: Ontology, lookups: DataFrame) -> DataFrame:
    """Match IRIs that have an rdf:type against search terms in which `*` is a wildcard.

    Returns (pattern, iri). Matching is case-sensitive and applies to the full IRI.
    """
    entities = (
        ontology.triples.where(f"p = '{TYPE}'")
        .where(~is_blank("s"))
        .selectExpr("s AS iri")
    )
    patterns = (
        lookups.where("term IS NOT NULL").selectExpr("term AS pattern").distinct()
    )
    patterns = patterns.withColumn("like_pattern", wildcard_to_like("pattern"))

    pattern_rows = patterns.limit(MAX_INLINE_PATTERNS + 1).collect()
    if not 0 < len(pattern_rows) <= MAX_INLINE_PATTERNS:
        return _search_by_ngrams(entities.distinct(), patterns)
    match_exprs = (
        f"if(iri LIKE {quoted(like)}, {quoted(pattern)}, NULL)"
        for pattern, like in pattern_rows
    )
    matches = entities.selectExpr(
        f"explode(array({', '.join(match_exprs)})) AS pattern", "iri"
    )
    return matches.where("pattern IS NOT NULL").distinct()


def _search_by_ngrams(entities: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match each pattern only against the IRIs that contain its least frequent n-gram."""

    def build_ngrams_expr(text: str, length: str) -> str:
        starts = f"sequence(1, greatest(length({text}) - {length} + 1, 1))"
        return f"transform({starts}, start -> substr({text}, start, {length}))"

    # Every pattern yields at least one n-gram, possibly the empty string, which all IRIs contain.
    piece_ngrams_expr = build_ngrams_expr(
        "piece", f"least(length(piece), {_GRAM_LENGTH})"
    )
    pattern_ngrams = patterns.selectExpr(
        "*",
        f"explode(flatten(transform(split(pattern, '[*]'), piece -> {piece_ngrams_expr}))) AS gram",
    )
    iri_ngrams_expr = f"flatten(transform(sequence(0, {_GRAM_LENGTH}), n -> {build_ngrams_expr('iri', 'n')}))"
    index = entities.selectExpr(
        "iri", f"explode(array_distinct({iri_ngrams_expr})) AS gram"
    )
    rarest_ngrams = aggregate(
        skew_join(
            pattern_ngrams,
            aggregate(index, ["gram"], "count(*) AS n"),
            ["gram"],
            "left",
        ),
        patterns.columns,
        "min(struct(coalesce(n, 0), gram)).gram AS gram",
    )
    candidates = index.join(rarest_ngrams, "gram")
    return candidates.where(F.like("iri", "like_pattern")).select("pattern", "iri")


def _lookup_relatives(
    steps: DataFrame, lookups: DataFrame, prefixes: Prefixes
) -> DataFrame:
    matched = skew_join(
        steps, resolve_terms(lookups, "cls", prefixes), ["cls"], "left_semi"
    )
    return matched.distinct().withColumn("anonymous", is_blank("relative"))
