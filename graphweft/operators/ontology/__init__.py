"""Reading and querying the asserted axioms of an OWL ontology.

Triples are (s, p, o, o_kind, lang, datatype) rows and may contain duplicates. `o_kind` is `iri`, `blank`
or `literal`. Blank nodes start with `_:`, and a literal is never treated as a node, regardless of its text.
"""
