"""A compact builder for test ontologies. All content built with it is synthetic."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from graphweft import vocabulary as v
from graphweft.operators.ontology.model import Ontology
from graphweft.operators.ontology.patterns import Literal
from graphweft.vocabulary import OWL
from tests.support import table

EX = v.Namespace("http://test.example/menu#")


class OntologyBuilder:
    """Accumulates triples. Methods that build an expression return its blank node."""

    def __init__(self, blank_prefix: str = "test") -> None:
        self.rows: list[tuple] = []
        self._blank_prefix = blank_prefix
        self._numbers = itertools.count()

    def blank(self) -> str:
        return f"_:{self._blank_prefix}{next(self._numbers)}"

    def add(self, s: str, p: str, *objects: str | Literal) -> str:
        for o in objects:
            if isinstance(o, Literal):
                self.rows.append((s, p, o.text, "literal", o.lang, o.datatype))
            else:
                self.rows.append(
                    (s, p, o, "blank" if o.startswith("_:") else "iri", None, None)
                )
        return s

    def cls(self, iri: str, *parents: str) -> str:
        self.add(iri, v.TYPE, v.CLASS)
        return self.add(iri, v.SUBCLASS_OF, *parents)

    def define(self, iri: str, definition: str) -> str:
        return self.add(self.cls(iri), v.EQUIVALENT_CLASS, definition)

    def prop(self, iri: str, *types: str) -> str:
        return self.add(iri, v.TYPE, OWL("ObjectProperty"), *types)

    def chain(self, *members: str | Literal, end: str | Literal = v.NIL) -> str:
        for member in reversed(members):
            end = self.add(self.add(self.blank(), v.FIRST, member), v.REST, end)
        return end

    def restriction(self, prop: str, predicate: str, *fillers: str | Literal) -> str:
        node = self.add(
            self.add(self.blank(), v.TYPE, v.RESTRICTION), v.ON_PROPERTY, prop
        )
        return self.add(node, OWL(predicate), *fillers)

    def some(self, prop: str, *fillers: str | Literal) -> str:
        return self.restriction(prop, "someValuesFrom", *fillers)

    def only(self, prop: str, filler: str) -> str:
        return self.restriction(prop, "allValuesFrom", filler)

    def value(self, prop: str, filler: str | Literal) -> str:
        return self.restriction(prop, "hasValue", filler)

    def at_least(self, prop: str, n: int | str) -> str:
        return self.restriction(prop, "minCardinality", Literal(str(n)))

    def all_of(self, *operands: str | Literal) -> str:
        return self.add(self.blank(), OWL("intersectionOf"), self.chain(*operands))

    def any_of(self, *operands: str | Literal) -> str:
        return self.add(self.blank(), OWL("unionOf"), self.chain(*operands))

    def one_of(self, *individuals: str) -> str:
        return self.add(self.blank(), OWL("oneOf"), self.chain(*individuals))

    def none_of(self, operand: str) -> str:
        return self.add(self.blank(), v.COMPLEMENT_OF, operand)

    def group(self, *members: str, kind: str = "AllDisjointClasses") -> str:
        return self.add(
            self.add(self.blank(), v.TYPE, OWL(kind)),
            OWL("members"),
            self.chain(*members),
        )

    def triples(self, spark: SparkSession) -> DataFrame:
        schema = (
            "s STRING, p STRING, o STRING, o_kind STRING, lang STRING, datatype STRING"
        )
        return table(spark, schema, self.rows)

    def ontology(self, spark: SparkSession) -> Ontology:
        return Ontology(self.triples(spark))
