"""Tests for each pipeline stage and for queries on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from graphweft.llm import queries
from graphweft.plans.scratch import materialize
from tests.llm import brute_force
from tests.support import assert_rows, rows

EXPECTED_COLUMNS = {
    queries.archived_pages: "page_id payload_bytes payload_digest record_type refers_to",
    queries.repeated_passages: "doc_id n_words n_removed kept_sha256",
    queries.url_verdicts: "page_id host path rule verdict",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.page_texts: "page_id url text n_chars",
    queries.quality_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept failure_bits"
    ),
    queries.quality_rule_ablations: "policy rule n_failing n_kept n_regained words_regained",
    queries.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.near_duplicates: "doc_id fingerprint component_id",
    queries.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    queries.source_mix: "doc_id size source_size target taken source first_shard",
    queries.common_lines: "doc_id n_lines n_dropped kept_sha256",
    corpus_pipeline.run: "doc_id n_tokens ids_sha256 decoded_sha256 token_ids",
}


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert result.columns == EXPECTED_COLUMNS[query].split()
    assert not rows(result)


def test_each_stage_transforms_edge_case_rows_with_extra_columns(
    spark, corpus_dir, cluttered
):
    stage_dfs = [cluttered("documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    encoded_df = stage_dfs.pop()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(rows(df)) for df in stage_dfs
    )

    assert raw > filtered > exact_deduped > near_deduped
    assert filtered.total() > 0.8 * raw.total()
    normalized_texts = [
        "".join(brute_force.words(row[1])) for row in exact_deduped.elements()
    ]
    assert sorted(normalized_texts) == sorted(
        {"".join(brute_force.words(row[1])) for row in filtered}
    )
    roots = brute_force.hamming_components(
        (brute_force.compute_simhash(row[1]) for row in exact_deduped), 4
    )
    assert near_deduped.total() == len(set(roots.values()))
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2}
    assert_rows(encoded_df.select("doc_id"), [row[:1] for row in mixed.elements()])
    assert_rows(corpus_pipeline.run(spark, corpus_dir), rows(encoded_df))
