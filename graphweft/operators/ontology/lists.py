"""Flattening and validation of RDF collections.

A cell is a subject of rdf:first or rdf:rest, and a head is a cell referenced by a predicate other
than rdf:rest. A list is well-formed if every cell from its head onward has exactly one rdf:first and
one rdf:rest, and the last cell points to rdf:nil. Any other list, including a cyclic one, is malformed.
"""

from pyspark.sql import DataFrame

from graphweft.plans.frames import aggregate, union_all
from graphweft.plans.paths import shortest_paths
from graphweft.plans.scratch import materialize
from graphweft.vocabulary import FIRST, NIL, REST


def list_cells(triples: DataFrame) -> DataFrame:
    """Return one row per list cell as (cell, is_head, is_sound, member, member_kind, next)."""
    cell_terms = triples.where(f"p IN ('{FIRST}', '{REST}')").selectExpr(
        "s AS cell",
        f"p = '{FIRST}' AS is_first",
        "struct(o, o_kind, lang, datatype) AS term",
    )
    bounds = aggregate(
        cell_terms,
        ["cell"],
        *(
            f"{agg_func}(term) FILTER (WHERE {condition}) AS {prefix}_{agg_func}"
            for prefix, condition in (("first", "is_first"), ("rest", "NOT is_first"))
            for agg_func in ("min", "max")
        ),
    )
    referenced = triples.where(f"p != '{REST}' AND o_kind != 'literal'").selectExpr(
        "o AS cell", "true AS is_head"
    )
    return bounds.join(referenced.distinct(), "cell", "left").selectExpr(
        "cell",
        "is_head IS TRUE AS is_head",
        "(first_min = first_max AND rest_min = rest_max AND rest_min.o_kind != 'literal') IS TRUE "
        "AS is_sound",
        "first_min.o AS member",
        "first_min.o_kind AS member_kind",
        "rest_min.o AS next",
    )


def flatten_lists(triples: DataFrame) -> DataFrame:
    """Flatten all well-formed lists into (list_id, pos, member, member_kind), with a zero-based `pos`."""
    cells = materialize(list_cells(triples).where("is_sound"))
    heads = cells.where("is_head").selectExpr("cell AS src")
    edges = cells.where(f"next != '{NIL}'").selectExpr("cell AS src", "next AS dst")
    visited = union_all(
        heads.selectExpr("src", "src AS dst", "0 AS distance"),
        shortest_paths(edges, heads, chains=True),
    ).toDF("list_id", "cell", "pos")
    terminated_lists = visited.join(
        cells.where(f"next = '{NIL}'"), "cell", "left_semi"
    ).select("list_id")
    return (
        visited.join(cells, "cell")
        .join(terminated_lists, "list_id", "left_semi")
        .select("list_id", "pos", "member", "member_kind")
    )


def find_malformed_lists(triples: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `list_id` of every list head that has no rows in `members`."""
    heads = list_cells(triples).where("is_head").selectExpr("cell AS list_id")
    return heads.join(members.where("pos = 0"), "list_id", "left_anti")
