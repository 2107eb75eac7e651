"""Helpers for IRIs and blank node labels. Arguments are column names or SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_replace,
    replace,
)

from graphweft.functions.sql_text import quoted
from graphweft.vocabulary import PREFIXES

BLANK_PREFIX = "_:"


def is_blank(node: str) -> Column:
    """Return whether `node` is a blank node. Literals are not nodes, so filter them out first."""
    return expr(f"startswith({node}, '{BLANK_PREFIX}')")


def is_named(node: str) -> Column:
    """Return whether `node` is an IRI."""
    return expr(f"NOT startswith({node}, '{BLANK_PREFIX}')")


def local_name(iri: str) -> Column:
    """Return the substring after the last `#`, falling back to the last `/` and then to the whole IRI."""
    return expr(f"substring_index({iri}, if(contains({iri}, '#'), '#', '/'), -1)")


def namespace(iri: str) -> Column:
    """Return the part of the IRI before its local name."""
    return left(expr(iri), length(expr(iri)) - length(local_name(iri)))


def pair_key(left_iri: str, right_iri: str) -> Column:
    """Build an order-independent key for two IRIs by joining their sorted local names with `+`."""
    local_names = local_name(left_iri), local_name(right_iri)
    return concat_ws("+", least(*local_names), greatest(*local_names))


def expand_prefix(term: str, prefixes: Mapping[str, str] = PREFIXES) -> Column:
    """Expand a prefixed name such as `owl:Class` to its full IRI, leaving other terms unchanged."""
    expansions = (
        f"if(startswith({term}, {quoted(f'{prefix}:')}), "
        f"concat({quoted(iri)}, substr({term}, {len(prefix) + 2})), NULL)"
        for prefix, iri in prefixes.items()
    )
    return expr(f"coalesce({', '.join([*expansions, term])})")


def wildcard_to_like(pattern: str) -> Column:
    """Convert a pattern whose only wildcard is `*` to a SQL LIKE pattern."""
    return replace(
        regexp_replace(expr(pattern), r"[\\%_]", r"\\$0"), lit("*"), lit("%")
    )
