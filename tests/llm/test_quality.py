"""Tests for quality metrics, filtering policies and rule ablations."""

import re

import pyarrow.parquet as pq

from graphweft.llm import quality, queries
from graphweft.sources.stored import StoredTable
from tests.llm import brute_force
from tests.llm.corpus import TEXTS_SCHEMA
from tests.support import assert_rows, plan_text, rows, table


def expected_quality_metrics(text):
    words = brute_force.words(text)
    lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_repeated = len(brute_force.repeated_positions([text], 3)[0])
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_brute_force(spark, corpus_dir, documents):
    actual = queries.quality_verdicts(spark, corpus_dir).toArrow()
    assert_rows(
        actual.select(range(7)),
        [(doc["doc_id"], *expected_quality_metrics(doc["text"])) for doc in documents],
    )
    assert (True, True) not in rows(actual.select(["base_failed", "kept"]))


def test_verdicts_match_quality_labels(spark, samples):
    labels = dict(
        rows(
            pq.read_table(
                samples / "sf0.01" / "labels.parquet", columns=["doc_id", "quality"]
            )
        )
    )
    verdicts_df = queries.quality_verdicts(spark, str(samples / "sf0.01")).where(
        "NOT base_failed"
    )
    assert all(
        labels.get(doc_id, kept) == kept
        for doc_id, kept in rows(verdicts_df.select("doc_id", "kept"))
    )


def test_each_rule_sets_its_failure_bit(spark):
    # Synthetic texts covering several kinds of low-quality content.
    words = [a + b + "word" for a in "abcdefghij" for b in "klmnop"]
    clean_text = " ".join(words) + "."
    cases = [
        (clean_text, []),
        (" ".join(words[:49]) + ".", ["too_short"]),
        (" ".join(words[:50]) + ".", []),
        (f"{clean_text} {clean_text}", ["mostly_repeated"]),
        (clean_text.replace("word", "wordwordword"), ["odd_word_length"]),
        (clean_text.replace("word", "#word"), ["many_symbols"]),
        (clean_text.upper(), ["mostly_capitals"]),
        (clean_text.replace("word", "1234"), ["few_letters"]),
        (clean_text + "\nYes." * 2, ["some_duplicate_lines"]),
        (clean_text + "\nYes." * 4, ["some_duplicate_lines", "mostly_duplicate_lines"]),
        (clean_text[:-1], ["few_sentence_ends"]),
    ]
    metrics_df = quality.build_quality_metrics(
        table(spark, TEXTS_SCHEMA, enumerate(text for text, _ in cases))
    )
    assert_rows(
        metrics_df.select("doc_id", "failure_bits"),
        enumerate(quality.build_rule_mask(rules) for _, rules in cases),
    )


def test_policies_and_ablations_run_on_stored_metrics(spark, cluttered, tmp_path):
    quality.build_quality_metrics(cluttered("documents"), str(tmp_path))
    metrics_df = StoredTable.load(spark, str(tmp_path))
    doc_results = [
        (
            {rule for rule in quality.RULES if bits & quality.build_rule_mask([rule])},
            n_words,
        )
        for bits, n_words in rows(metrics_df.select("failure_bits", "n_words"))
    ]

    def passes(policy, failures):
        return (
            not failures & set(policy.required)
            and len(failures & set(policy.advisory)) <= policy.tolerance
        )

    expected = []
    for policy in quality.POLICIES:
        n_kept = sum(passes(policy, failures) for failures, _ in doc_results)
        assert quality.apply_policy(metrics_df, policy).where("kept").count() == n_kept
        for rule in quality.RULES:
            regained_sizes = [
                n
                for failures, n in doc_results
                if passes(policy, failures - {rule}) and not passes(policy, failures)
            ]
            n_failing = sum(rule in failures for failures, _ in doc_results)
            expected.append(
                (
                    policy.version,
                    rule,
                    n_failing,
                    n_kept,
                    len(regained_sizes),
                    sum(regained_sizes),
                )
            )
    assert_rows(quality.compute_rule_ablations(metrics_df), expected)


def test_metrics_plan_tokenizes_once_without_python_udfs_or_shuffle(cluttered):
    plan = plan_text(
        quality._compute_text_metrics(cluttered("documents")).where(
            "n_repeat_words > n_words / 2"
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1
