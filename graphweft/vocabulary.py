"""IRIs of the RDF, RDFS, OWL and menu vocabulary terms used by the operators."""

from collections.abc import Callable, Mapping

# Resolves a menu term name, such as `hasComponent`, to its IRI in the target ontology.
Terms = Callable[[str], str]


class Namespace(str):
    """An IRI prefix that expands local names to full IRIs when called, e.g. `OWL("Class")`."""

    def __call__(self, local_name: str) -> str:
        return f"{self}{local_name}"

    def renaming(self, overrides: Mapping[str, str]) -> Terms:
        """Return a term resolver for this namespace that applies ontology-specific local name `overrides`."""
        return lambda term: self(overrides.get(term, term))


RDF = Namespace("http://www.w3.org/1999/02/22-rdf-syntax-ns#")
RDFS = Namespace("http://www.w3.org/2000/01/rdf-schema#")
OWL = Namespace("http://www.w3.org/2002/07/owl#")
XSD = Namespace("http://www.w3.org/2001/XMLSchema#")
MENU = Namespace("http://vocab.example/menu#")

PREFIXES = {"m": MENU, "rdf": RDF, "rdfs": RDFS, "owl": OWL, "xsd": XSD}

TYPE = RDF("type")
FIRST = RDF("first")
REST = RDF("rest")
NIL = RDF("nil")

SUBCLASS_OF = RDFS("subClassOf")
SUBPROPERTY_OF = RDFS("subPropertyOf")
DOMAIN = RDFS("domain")
RANGE = RDFS("range")
LABEL = RDFS("label")

CLASS = OWL("Class")
NOTHING = OWL("Nothing")
INDIVIDUAL = OWL("NamedIndividual")
RESTRICTION = OWL("Restriction")
ON_PROPERTY = OWL("onProperty")
EQUIVALENT_CLASS = OWL("equivalentClass")
COMPLEMENT_OF = OWL("complementOf")
DISJOINT_WITH = OWL("disjointWith")
INVERSE_OF = OWL("inverseOf")
FUNCTIONAL = OWL("FunctionalProperty")
INVERSE_FUNCTIONAL = OWL("InverseFunctionalProperty")
TRANSITIVE = OWL("TransitiveProperty")

PROPERTY_TYPES = (
    OWL("ObjectProperty"),
    OWL("DatatypeProperty"),
    OWL("AnnotationProperty"),
)
MEMBER_LISTS = (OWL("members"), OWL("distinctMembers"))

# Short names used for OWL constructs in result tables.
RESTRICTION_KINDS = {
    OWL("someValuesFrom"): "some",
    OWL("allValuesFrom"): "only",
    OWL("hasValue"): "value",
    OWL("minCardinality"): "min",
}
LIST_KINDS = {
    OWL("intersectionOf"): "and",
    OWL("unionOf"): "or",
    OWL("oneOf"): "one_of",
}
GROUP_KINDS = {OWL("AllDisjointClasses"): "disjoint", OWL("AllDifferent"): "different"}
