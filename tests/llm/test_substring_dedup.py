"""Tests for recompression and substring deduplication."""

import random

import numpy as np
import pytest

from graphweft.llm import queries, queries_sql
from graphweft.llm.recompression import recompress, compute_window_anchors
from graphweft.llm.substring_dedup import remove_duplicate_substrings
from graphweft.llm.words import find_run_starts, mix64
from tests.llm import brute_force
from tests.llm.corpus import TEXTS_SCHEMA, random_text
from tests.support import assert_rows, rows, settings, table


def assert_matches_brute_force(docs, data, window):
    expected = []
    for (doc_id, text), removed in zip(
        data, brute_force.repeated_positions([t for _, t in data], window)
    ):
        words = brute_force.words(text)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append((doc_id, len(words), len(removed), kept_text, sorted(removed)))
    positions_expr = "flatten(transform(removed, span -> sequence(span.first, span.first + span.n_words - 1)))"
    result = remove_duplicate_substrings(docs, window).selectExpr(
        "doc_id", "n_words", "n_removed", "text", positions_expr
    )
    assert_rows(result, expected)


def random_repetitive_words(rng, n_distinct):
    """Generate word IDs containing runs, periodic repeats and copies of earlier spans."""
    words = [rng.randrange(n_distinct) for _ in range(50)]
    for _ in range(120):
        start = rng.randrange(len(words))
        words += rng.choice(
            [
                words[start : start + rng.randrange(80)],
                words[start : start + rng.randint(1, 5)] * rng.randrange(30),
                [rng.randrange(n_distinct) for _ in range(rng.randrange(40))],
            ]
        )
    return words


@pytest.mark.parametrize("n_distinct", [2, 3, 10, 1000])
def test_symbols_identify_one_passage_and_equal_windows_share_an_anchor(n_distinct):
    for seed in range(10):
        words = random_repetitive_words(random.Random(seed), n_distinct)
        word_hashes = mix64(np.array(words, np.uint64) + 1 + seed * n_distinct)
        passage_by_symbol, anchor_by_window = {}, {}
        for symbols in recompress(word_hashes, 9):
            for symbol, start, stop in zip(symbols.name, symbols.start, symbols.stop):
                assert (
                    passage_by_symbol.setdefault(symbol, words[start:stop])
                    == words[start:stop]
                )
        for window in (1, 8, 35):
            for pos, anchor in enumerate(
                compute_window_anchors(word_hashes, window)[: len(words) - window + 1]
            ):
                assert (
                    anchor_by_window.setdefault(
                        tuple(words[pos : pos + window]), anchor
                    )
                    == anchor
                )
                if pos % 97 == 0:
                    assert (
                        compute_window_anchors(word_hashes[pos : pos + window], window)[
                            0
                        ]
                        == anchor
                    )


def test_anchors_are_shift_invariant_and_shared_by_most_adjacent_windows():
    word_hashes = mix64(
        np.random.default_rng(0).integers(1, 5000, 100_000).astype(np.uint64)
    )
    anchors = compute_window_anchors(word_hashes, 35)
    assert len(find_run_starts(anchors)) < len(word_hashes) / 8
    assert (compute_window_anchors(word_hashes[1234:], 35) == anchors[1234:]).all()


@pytest.mark.parametrize("window, n_distinct", [(1, 900), (6, 3), (35, 2), (35, 500)])
def test_repetitive_texts_match_brute_force_when_groups_span_arrow_batches(
    spark, window, n_distinct
):
    rng = random.Random(window)
    words = [f"w{word}" for word in random_repetitive_words(rng, n_distinct)]
    boundaries = sorted(rng.sample(range(len(words)), 25))
    data = [
        (n, " ".join(words[start:stop]))
        for n, (start, stop) in enumerate(zip(boundaries, boundaries[1:]))
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_brute_force(table(spark, TEXTS_SCHEMA, data), data, window)


def test_removes_repeats_of_at_least_window_length_including_overlaps(spark):
    full_window = random_text(1, 35)
    too_short = random_text(2, 34)
    texts = [
        f"a {full_window} b",
        f"c {full_window} d",
        f"e {too_short} f",
        f"g {too_short} h",
        "x " * 36,
        "y " * 35,
        "p q " * 18 + "p",
    ]
    result = remove_duplicate_substrings(
        table(spark, TEXTS_SCHEMA, enumerate(texts))
    ).select("doc_id", "n_removed")
    assert_rows(result, enumerate([35, 35, 0, 0, 36, 0, 37]))


def test_high_frequency_passage_matches_brute_force(spark):
    passage = random_text(0, 40)
    data = [
        (n, f"{random_text(n, 8, 3)} {passage} {random_text(-n - 9999, 8, 3)}")
        for n in range(1, 2600)
    ]
    assert_matches_brute_force(table(spark, TEXTS_SCHEMA, data), data, 35)


def test_handles_edge_case_rows_and_column_name_collisions(cluttered, documents):
    assert_matches_brute_force(
        cluttered("documents"), [(d["doc_id"], d["text"]) for d in documents], 35
    )


def test_query_matches_sql(spark, corpus_dir):
    actual = queries.repeated_passages(spark, corpus_dir).toArrow()
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in rows(actual))
    assert_rows(actual, brute_force.sql_rows(corpus_dir, queries_sql.REPEATED_PASSAGES))
