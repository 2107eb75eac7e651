"""Test compaction, idempotent replay and recovery from failed writes in stored tables."""

import pytest
from pyspark.sql.functions import expr, lit

from graphweft.filesystem import TextFileStore
from graphweft.sources.commits import CommitLog, commit_dir_name
from graphweft.sources.stored import DistinctTable, KeyedTable, StoredTable
from tests.support import assert_rows, table

SCHEMA = "k STRING, n INT"


def get_scanned_commits(stored_table):
    return {
        name.partition("commit=")[2].partition("/")[0]
        for name in stored_table.read().inputFiles()
    }


def test_idempotent_append_insert_missing_and_replace(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, partition_by=["k"])
    assert_rows(stored_table.read(), [])
    for _ in range(2):
        stored_table.append(table(spark, SCHEMA, [("007", 1)]), token="batch-1")
    stored_table.append(table(spark, SCHEMA, []))
    stored_table.insert_missing(table(spark, SCHEMA, [("007", 2), ("b", 2)]), ["k"])
    snapshot_df = stored_table.read()
    assert_rows(stored_table.replace(table(spark, SCHEMA, [("c", 3)])), [("c", 3)])
    assert_rows(snapshot_df, [("007", 1), ("b", 2)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA)
    stored_table.append(table(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(4).select(
        lit("b").alias("k"), expr("INT(1 DIV (id - 3)) AS n")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        stored_table.replace(failing_df)
    assert_rows(stored_table.read(), [("a", 1)])
    stored_table.append(table(spark, SCHEMA, [("c", 2)]))
    assert_rows(stored_table.read(), [("a", 1), ("c", 2)])


def test_upserts_replace_all_rows_of_a_key_and_survive_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], merge_every=3)
    keyed_table.upsert(
        table(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)])
    )
    keyed_table.upsert(
        table(spark, SCHEMA, [("a", 3), ("b", None), (None, 2)]),
        delete_when="n IS NULL",
    )
    assert_rows(keyed_table.read(), [("a", 3), ("c", 1), (None, 2)])
    assert_rows(
        keyed_table.read(only=table(spark, "k STRING", [("b",), (None,)])), [(None, 2)]
    )

    keyed_table.upsert(table(spark, SCHEMA, [("d", 4)]))
    assert len(get_scanned_commits(keyed_table)) == 1
    keyed_table.upsert(table(spark, SCHEMA, [("c", 5)]))
    assert_rows(keyed_table.read(), [("a", 3), ("c", 5), ("d", 4), (None, 2)])


def test_compaction_rewrites_only_changed_partitions_and_preserves_deletes(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["k"], partition_by=["k"], merge_every=2
    )
    keyed_table.replace(table(spark, SCHEMA, [("a", 0), ("b", 0), ("quiet", 0)]))
    for change in [("b", None), *(("a", n) for n in range(7))]:
        keyed_table.upsert(table(spark, SCHEMA, [change]), delete_when="n IS NULL")
    assert_rows(keyed_table.read(), [("a", 6), ("quiet", 0)])
    assert len(get_scanned_commits(keyed_table)) == 2
    assert len(list(tmp_path.glob("*/k=quiet"))) == 1


def test_distinct_table_deduplicates_rows(spark, tmp_path):
    distinct_table = DistinctTable(spark, str(tmp_path), SCHEMA, merge_every=2)
    for n in range(3):
        distinct_table.append(table(spark, SCHEMA, [(None, 9), ("a", n)]))
        assert_rows(
            distinct_table.read(), [(None, 9), *(("a", i) for i in range(n + 1))]
        )


def test_append_after_thousands_of_commits_checks_few_files(
    spark, tmp_path, monkeypatch
):
    log = CommitLog(spark, str(tmp_path))
    for _ in range(3000):
        log.contents.tiers[0].append(log.next)
        commit_dir = tmp_path / commit_dir_name(log.announce())
        commit_dir.mkdir()
        (commit_dir / "_SUCCESS").touch()
    checked_files = []
    original_has = TextFileStore.has
    monkeypatch.setattr(
        TextFileStore,
        "has",
        lambda self, name: checked_files.append(name) or original_has(self, name),
    )
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, merge_every=None)
    written_df = stored_table.append(table(spark, SCHEMA, [("a", 1)]), token="batch")
    assert len(checked_files) < 30
    assert all(commit_dir_name(3001) in name for name in written_df.inputFiles())
    assert_rows(written_df, [("a", 1)])


def test_load_requires_a_saved_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable.load(spark, str(tmp_path))
    for n in (1, 2):
        StoredTable.save(table(spark, SCHEMA, [("a", n)]), str(tmp_path))
    assert_rows(StoredTable.load(spark, str(tmp_path)), [("a", 2)])
