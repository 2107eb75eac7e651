"""Tests for cuckoo filters and the incremental line deduplication index."""

import random

import numpy as np
import pytest

from graphweft.llm import queries, queries_sql
from graphweft.llm.cuckoo_filter import CuckooFilter, ShardedCuckooFilter
from graphweft.llm.line_dedup import LineIndex, drop_common_lines
from tests.llm import brute_force
from tests.llm.corpus import TEXTS_SCHEMA
from tests.support import assert_rows, rows, settings, table


def test_filter_supports_deletion_with_no_false_negatives_and_few_false_positives():
    retained, deleted, absent = np.random.default_rng(1).integers(
        -(2**63), 2**63, (3, 29_000)
    )
    cuckoo = CuckooFilter.with_room_for(58_000)
    cuckoo.insert(np.concatenate([retained, deleted]))
    assert 0 <= cuckoo.room < 1000 and not len(cuckoo.stash)
    assert ShardedCuckooFilter({0: cuckoo}, 1).contains(absent).sum() < 12
    cuckoo = CuckooFilter.from_bytes(*cuckoo.to_bytes())
    cuckoo.delete(deleted)
    sharded = ShardedCuckooFilter({0: cuckoo}, 1)
    assert (
        sharded.contains(retained).all()
        and sharded.contains(deleted).sum() < 8
        and len(cuckoo) == len(retained)
    )


def test_hashes_that_overflow_their_buckets_are_stashed():
    cuckoo = CuckooFilter.with_room_for(100)
    duplicate_hashes = np.full(20, 77 << 32)
    cuckoo.insert(duplicate_hashes)
    cuckoo.delete(duplicate_hashes[:19])
    assert (
        len(cuckoo) == 1
        and ShardedCuckooFilter({0: cuckoo}, 1).contains(duplicate_hashes).all()
    )
    cuckoo.delete(duplicate_hashes[:1])
    assert not ShardedCuckooFilter({0: cuckoo}, 1).contains(duplicate_hashes).any()


def test_query_matches_sql(spark, corpus_dir):
    expected = brute_force.sql_rows(corpus_dir, queries_sql.COMMON_LINES)
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_rows(queries.common_lines(spark, corpus_dir), expected)


def test_edge_case_rows_match_brute_force(cluttered, documents):
    docs = [(doc["doc_id"], doc["text"]) for doc in documents]
    assert_rows(
        drop_common_lines(cluttered("documents"), min_docs=2),
        brute_force.remove_common_lines(docs, docs, 2),
    )


def test_trims_and_case_folds_only_ascii_and_handles_long_documents(spark):
    long_text = "\n".join(f"line {n}" for n in range(200_000))
    docs = list(
        enumerate(
            [
                "Ab\n\nÄ\n\xa0c\n",
                "\x0b\x0c aB\t\r\n \nä\nc\nab",
                long_text,
                f"{long_text}\nown",
            ]
        )
    )
    expected = [(0, 5, 1, "\nÄ\n\xa0c\n"), (1, 5, 2, " \nä\nc")]
    expected += [(2, 200_000, 200_000, ""), (3, 200_001, 200_000, "own")]
    assert_rows(
        drop_common_lines(table(spark, TEXTS_SCHEMA, docs), min_docs=2), expected
    )


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng = random.Random(2)
    docs = [
        (n or None, "\n".join(["everywhere", *map(str, rng.sample(range(400), 9))]))
        for n in range(150)
    ]
    docs_df = table(spark, TEXTS_SCHEMA, docs)
    index = LineIndex(spark, str(tmp_path), min_docs=3, n_shards=4)

    def count_filter_entries():
        return sum(
            len(CuckooFilter.from_bytes(*row[1:3])) for row in rows(index.filters())
        )

    def check(indexed_docs, **options):
        assert_rows(
            index.clean(docs_df, **options),
            brute_force.remove_common_lines(docs, indexed_docs, 3),
        )
        assert count_filter_entries() == index.counts().where("n_docs >= 3").count()

    index.insert(table(spark, TEXTS_SCHEMA, docs[:40]))
    initial_counts = rows(index.counts())
    index.insert(docs_df)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        check(docs, max_broadcast_bytes=0)
    index.delete(spark.range(40, 999).toDF("doc_id"))
    check(docs[:40])
    assert_rows(index.counts(), initial_counts)
    index.delete(docs_df)
    assert not rows(index.counts()) and not count_filter_entries()


def test_filter_false_positives_do_not_drop_lines(spark, tmp_path):
    candidate_dfs = []

    class SpyLineIndex(LineIndex):
        def _passing_filters(self, lines, max_broadcast_bytes):
            candidate_dfs.append(super()._passing_filters(lines, max_broadcast_bytes))
            return candidate_dfs[-1]

    index = SpyLineIndex(spark, str(tmp_path), min_docs=1, n_shards=1)
    index.insert(
        spark.range(900).selectExpr("id AS doc_id", "concat('known ', id) AS text")
    )
    cleaned_df = index.clean(
        spark.range(100_000).selectExpr("id AS doc_id", "concat('new ', id) AS text")
    )
    assert (
        0 < candidate_dfs[0].count() < 40
        and cleaned_df.where("n_dropped > 0").isEmpty()
    )


def test_reopening_index_with_different_settings_raises(spark, tmp_path):
    LineIndex(spark, str(tmp_path), min_docs=3)
    with pytest.raises(ValueError, match="min_docs=3"):
        LineIndex(spark, str(tmp_path), min_docs=4)
