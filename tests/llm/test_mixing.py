"""Tests for source mixing: word targets, shard apportionment and block selection."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from graphweft.llm import mixing, queries
from tests.llm import brute_force
from tests.llm.corpus import random_text
from tests.support import assert_rows, rows, settings, table

SOURCE_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def redistribute_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights, remaining, targets = (
        dict(zip(sources, cycle([3, 1, 2]))),
        Fraction(3, 2) * source_sizes.total(),
        {},
    )
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining -= targets[source]
            del weights[source]


def test_mix_meets_source_targets_and_is_deterministic(
    spark, corpus_dir, cluttered, documents
):
    doc_sizes = [
        (doc["doc_id"], len(brute_force.words(doc["text"])), doc["source"])
        for doc in documents
    ]
    sizes, sampled_words = Counter(), Counter()
    for _, size, source in doc_sizes:
        sizes[source] += size
    targets = redistribute_targets(sizes)

    actual = queries.source_mix(spark, corpus_dir).toArrow()
    assert_rows(
        actual.select(range(4)),
        [(doc_id, size, sizes[s], float(targets[s])) for doc_id, size, s in doc_sizes],
    )
    for _, size, _, _, n_sampled, source, _ in rows(actual):
        assert 0 <= n_sampled <= 2 * size
        sampled_words[source] += n_sampled
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_mix = queries.plan_training_mix(
            cluttered("documents").repartition(7)
        )
        assert_rows(
            repartitioned_mix.documents.select(actual.column_names), rows(actual)
        )
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


def test_shard_quotas_follow_sainte_lague_and_only_remainder_blocks_are_partial(spark):
    data = [(n, random_text(n, 5 + n % 23), "abcd"[n % 4]) for n in range(200)]
    docs = table(spark, SOURCE_DOCS_SCHEMA, data)
    mix = mixing.plan_mix(
        docs,
        {"a": 8, "b": 4, "c": 1},
        budget=0.5,
        max_epochs=2,
        block_words=10,
        shard_blocks=13,
    )
    targets = dict(rows(mix.documents.select("source", "target")))
    assert targets.pop("d") == 0

    allocated, quotas = Counter(), Counter()
    while below_target := [
        source
        for source in sorted(targets)
        if 10 * allocated[source] < round(targets[source])
    ]:
        next_source = max(
            below_target,
            key=lambda source: targets[source] / (2 * allocated[source] + 1),
        )
        quotas[allocated.total() // 13, next_source] += 1
        allocated[next_source] += 1
    assert_rows(mix.quotas, [(*key, n_blocks) for key, n_blocks in quotas.items()])

    block_sizes = Counter()
    usage_counts = defaultdict(Counter)
    for shard, source, block, doc_id, start, n_words in rows(mix.pieces):
        block_sizes[shard, source, block] += n_words
        usage_counts[source].update(
            (doc_id, pos) for pos in range(start, start + n_words)
        )
    partial_blocks = [
        (source, n_words)
        for (_, source, _), n_words in block_sizes.items()
        if n_words != 10
    ]
    assert sorted(partial_blocks) == sorted(
        (source, round(target) % 10)
        for source, target in targets.items()
        if round(target) % 10
    )
    assert Counter(key[:2] for key in block_sizes) == quotas
    assert {
        source: max(counts.values()) for source, counts in usage_counts.items()
    } == {"a": 2, "b": 1, "c": 1}


def test_source_smaller_than_one_block_meets_target(spark):
    data = [
        (0, random_text(0, 400), "small"),
        *((n, "word " * 20_000, "large") for n in range(1, 50)),
    ]
    mix = mixing.plan_mix(
        table(spark, SOURCE_DOCS_SCHEMA, data),
        [1],
        budget=1.5,
        max_epochs=2,
        block_words=2048,
    )
    assert_rows(
        mix.documents.groupBy("source").sum("taken"),
        [("small", 800), ("large", 1_469_800)],
    )


def test_quotient_ties_are_broken_by_source_order(spark):
    docs = table(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(n, random_text(n, 20), source) for n, source in enumerate([None, "b", "a"])],
    )
    mix = mixing.plan_mix(docs, [1], block_words=10, shard_blocks=1)
    assert_rows(
        mix.quotas,
        [(shard, source, 1) for shard, source in enumerate(["a", "b", None] * 2)],
    )


def test_sampling_depends_on_seed_and_does_not_split_documents(spark):
    data = [(n, random_text(n, 10), None) for n in range(100)]
    docs = table(spark, SOURCE_DOCS_SCHEMA, data)
    first_sample, second_sample = (
        Counter(
            rows(
                mixing.apply_mix(
                    docs, mixing.plan_mix(docs, [1], 1.3, max_epochs=2, seed=seed)
                )
            )
        )
        for seed in (1, 2)
    )
    assert first_sample != second_sample
    assert set(first_sample) == set(data) and Counter(first_sample.values()) == {
        1: 70,
        2: 30,
    }


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mixing.plan_mix(table(spark, SOURCE_DOCS_SCHEMA, [(1, "a", "s")]), [1, -1])
