"""Test the reasoners and the jobs built on them against brute-force rule application."""

import random
from itertools import combinations

import pytest

from graphweft import vocabulary as v
from graphweft.operators.inference.constructs import classify_min_cardinality
from graphweft.queries import ontology
from graphweft.sources.tables import read_table
from tests.owl import EX, OntologyBuilder
from tests.support import assert_rows, rows, settings, table


def test_min_cardinality_requires_enough_pairwise_disjoint_fillers(spark):
    builder = OntologyBuilder()
    rng = random.Random(2)
    has_prop = EX("has")
    builder.define(
        EX("Rich"), builder.all_of(EX("Dish"), builder.at_least(has_prop, 8))
    )
    for dish, n_colours in (("Plain", 7), ("Varied", 8)):
        fillers = [EX(f"{dish}{n}") for n in range(60)]
        builder.cls(
            EX(dish),
            EX("Dish"),
            *(builder.some(has_prop, filler) for filler in fillers),
        )
        for a, b in combinations(range(60), 2):
            if (a - b) % n_colours and (b < 8 or rng.random() < 0.9):
                builder.add(fillers[a], v.DISJOINT_WITH, fillers[b])
    assert_rows(
        classify_min_cardinality(builder.ontology(spark)), [(EX("Varied"), EX("Rich"))]
    )
