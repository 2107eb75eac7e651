"""Tests for suffix-array detection and collapsing of periodic runs."""

import itertools
import random

import numpy as np
import pytest

from graphweft.llm import suffix_array
from graphweft.llm.periodic_runs import collapse_runs, summarize_runs
from graphweft.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.corpus import TEXTS_SCHEMA, random_text
from tests.support import assert_rows, plan_text, rows, table


def find_runs(symbols):
    starts, lengths, periods = SuffixArray(np.array([-1, *symbols, -2])).runs()
    return list(zip((starts - 1).tolist(), lengths.tolist(), periods.tolist()))


def test_runs_match_brute_force_on_all_short_binary_strings():
    for length in range(10):
        for symbols in itertools.product([0, 1], repeat=length):
            assert find_runs(symbols) == brute_force.find_periodic_runs(symbols, 2, 2)


def test_runs_match_brute_force_on_highly_repetitive_strings(monkeypatch):
    monkeypatch.setattr(suffix_array, "_SUFFIXES_AT_ONCE", 100)
    previous = [0]
    fibonacci = [0, 1]
    rng = random.Random(1)
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    segments = [
        [rng.randrange(3) for _ in range(rng.randrange(1, 5))] * rng.randrange(1, 7)
        for _ in range(90)
    ]
    for symbols in (
        fibonacci,
        sum(segments, []),
        sum(segments[:7], []) * 5,
        [rng.randrange(2) for _ in range(999)],
    ):
        assert find_runs(symbols) == brute_force.find_periodic_runs(symbols, 2, 2)


def test_edge_case_rows_match_brute_force_without_shuffle(cluttered, documents):
    expected = []
    for doc in documents:
        words = brute_force.words(doc["text"])
        runs = brute_force.find_periodic_runs(words, 6, 4)
        kept_words = brute_force.collapse_repeats(words, runs)
        spans = tuple(sum(runs, ()))
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(words) - len(kept_words),
                spans,
                " ".join(kept_words),
            )
        )
    collapsed_df = collapse_runs(cluttered("documents"))
    spans = "flatten(transform(runs, run -> array(run.start, run.length, run.period)))"
    assert_rows(
        collapsed_df.selectExpr("doc_id", "n_words", "n_dropped", spans, "text"),
        expected,
    )
    assert "Exchange" not in plan_text(collapsed_df)


def test_handles_ties_nested_runs_long_texts_and_document_boundaries(spark):
    texts = [
        "a " * 8 + "b c " * 4,
        ("x " * 6 + "y ") * 4,
        "go go go",
        "go go go",
        None,
        "on " * 400_000,
        f"{random_text(1, 50_000)} " * 4 + "end",
    ]
    summary_df = summarize_runs(
        collapse_runs(table(spark, TEXTS_SCHEMA, enumerate(texts)).coalesce(1))
    )
    no_runs = (0, None, None, None, None, 0)
    expected = [
        (2, 0, 8, 1, 8000, 13),
        (5, 0, 28, 7, 4000, 26),
        no_runs,
        no_runs,
        no_runs,
    ]
    expected += [
        (1, 0, 400_000, 1, 400_000_000, 399_999),
        (1, 0, 200_000, 50_000, 4000, 150_000),
    ]
    assert_rows(
        summary_df.drop("runs_sha256", "collapsed_sha256"),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_handles_empty_input_and_rejects_invalid_min_periods(spark):
    assert not rows(summarize_runs(collapse_runs(table(spark, TEXTS_SCHEMA, []))))
    with pytest.raises(ValueError):
        collapse_runs(table(spark, TEXTS_SCHEMA, []), min_periods=1)
