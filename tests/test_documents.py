"""Tests for RDF/XML parsing and triple store maintenance. All documents are synthetic, many deliberately malformed."""

from collections import Counter
from xml.sax.saxutils import escape, quoteattr

import pytest

from graphweft import vocabulary as v
from graphweft.queries import ontology
from graphweft.sources.tables import SCHEMAS, read_table
from tests import odd_rows
from tests.odd_rows import at
from tests.owl import EX
from tests.support import assert_rows, rows, table


def make_rdf_document(content, attributes=""):
    return f'<r:RDF xmlns:r="{v.RDF}" xmlns:e="{EX}" {attributes}>{content}</r:RDF>'


def documents(spark, *bodies, url="http://test.example/a/menu#top", fetched_at=0):
    data = [(doc_id, url, at(fetched_at), body) for doc_id, body in enumerate(bodies)]
    return table(spark, SCHEMAS["ontology_docs"], data)


def canonicalize_blank_nodes(triples):
    """Relabel each blank node with a hash of its neighbourhood so that isomorphic graphs compare equal."""
    triples, labels = set(triples), {}

    def relabel(term, kind="blank"):
        return (
            labels.get(term, "") if kind == "blank" and term.startswith("_:") else term
        )

    for _ in range(4):
        edges_by_node = {}
        for s, p, o, kind, *tags in triples:
            edges_by_node.setdefault(s, []).append(f"{p} > {relabel(o, kind)} {tags}")
            edges_by_node.setdefault(o if kind == "blank" else "", []).append(
                f"{p} < {relabel(s)}"
            )
        labels = {
            node: hash(tuple(sorted(edges))) for node, edges in edges_by_node.items()
        }
    return Counter(
        (relabel(s), p, relabel(o, kind), kind, *tags)
        for s, p, o, kind, *tags in triples
    )


def render_rdf_xml(triples):
    def render_node(node, attribute):
        return (
            f'r:nodeID="{node[2:]}"'
            if node.startswith("_:")
            else f"r:{attribute}={quoteattr(node)}"
        )

    def render_triple(s, p, o, kind, lang, datatype):
        namespace, _, local_name = p.rpartition("#")
        literal_attr = (
            f'xml:lang="{lang}"'
            if lang
            else f'r:datatype="{datatype}"' if datatype else ""
        )
        object_xml = (
            f"{literal_attr}>{escape(o)}</p:{local_name}>"
            if kind == "literal"
            else f"{render_node(o, 'resource')}/>"
        )
        return f'<r:Description {render_node(s, "about")}><p:{local_name} xmlns:p="{namespace}#" {object_xml}</r:Description>'

    return make_rdf_document("".join(render_triple(*triple) for triple in triples))


# Examples from RFC 3986, section 5.4, plus a few extra cases, resolved against the base //a/b/c/d;p?q.
IRI_RESOLUTION_CASES = """
    g //a/b/c/g                  ./g //a/b/c/g                g/ //a/b/c/g/              /g //a/g
    //g //g                      ?y //a/b/c/d;p?y             g?y //a/b/c/g?y            #s //a/b/c/d;p?q#s
    g#s //a/b/c/g#s              g?y#s //a/b/c/g?y#s          ;x //a/b/c/;x              g;x //a/b/c/g;x
    g;x?y#s //a/b/c/g;x?y#s      . //a/b/c/                   ./ //a/b/c/                .. //a/b/
    ../ //a/b/                   ../g //a/b/g                 ../.. //a/                 ../../ //a/
    ../../g //a/g                ../../../g //a/g             ../../../../g //a/g        /./g //a/g
    /../g //a/g                  g. //a/b/c/g.                .g //a/b/c/.g              g.. //a/b/c/g..
    ..g //a/b/c/..g              ./../g //a/b/g               ./g/. //a/b/c/g/           g/./h //a/b/c/g/h
    g/../h //a/b/c/h             g;x=1/./y //a/b/c/g;x=1/y    g;x=1/../y //a/b/c/y       g?y/./x //a/b/c/g?y/./x
    g?y/../x //a/b/c/g?y/../x    g#s/./x //a/b/c/g#s/./x      g#s/../x //a/b/c/g#s/../x
    x//y //a/b/c/x//y            x? //a/b/c/x?                # //a/b/c/d;p?q#           ? //a/b/c/d;p?
""".split()


def test_blank_node_labels_are_deterministic_and_document_scoped(spark, data_dir):
    loaded_df = ontology.ontology_load(spark, data_dir)
    assert_rows(ontology.ontology_load(spark, data_dir), rows(loaded_df))
    label_doc_pairs = {
        (label, row[0]) for row in rows(loaded_df) for label in row[-2:] if label
    }
    assert len(label_doc_pairs) == len(dict(label_doc_pairs)) > 0

    valid_ids = {row[0] for row in rows(loaded_df)} | {odd_rows.ontology_docs()[0][0]}
    all_ids = {row[0] for row in rows(read_table(spark, data_dir, "ontology_docs"))}
    assert {
        row[0] for row in rows(ontology.rejected_documents(spark, data_dir))
    } == all_ids - valid_ids
