"""Tests for WARC archive naming and the output left by task retries and failed jobs."""

import gzip
from types import SimpleNamespace

import pyarrow as pa
import pytest

from graphweft.llm import warc, warc_sink
from graphweft.llm.warc_records import parse_records
from tests.llm.corpus import PAGES_SCHEMA
from tests.support import assert_rows, table

PAGE_ROWS = [(page_id, "u", f"page {page_id % 3}") for page_id in (4, 0, 6, 2, 5, 1, 3)]


def read_payloads(spark, path):
    return warc.resolve_revisits(
        warc.read_records(spark, path, with_payloads=True)
    ).select("page_id", "payload")


def test_tasks_write_archives_without_text_sink(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(warc_sink, "_write_as_text")
    out_dir = tmp_path / "für 100% all"
    warc.write_archives(
        table(spark, PAGES_SCHEMA, PAGE_ROWS).coalesce(1),
        str(out_dir),
        min_bytes=99,
        records_per_file=3,
    )

    archives = sorted(out_dir.glob("*.warc.gz"))
    page_ids = [
        [record["page_id"] for record in parse_records([file.read_bytes()])]
        for file in archives
    ]
    assert page_ids == [[4, 0, 6], [2, 5, 1], [3]]
    assert set(out_dir.glob("[!.]*")) == {*archives, out_dir / "_SUCCESS"}


def test_commit_is_idempotent_and_publishes_only_listed_attempt(tmp_path, monkeypatch):
    task_context = SimpleNamespace(partitionId=lambda: 7)
    monkeypatch.setattr(
        warc_sink, "TaskContext", SimpleNamespace(get=lambda: task_context)
    )
    (tmp_path / "_drafts").mkdir()

    def run_attempt(letters):
        members = [[gzip.compress(letter.encode())] for letter in letters]
        return list(warc_sink._write_staged_files(iter, tmp_path.as_uri(), 2, members))

    def commit(name_batches):
        list(warc_sink._commit_staged_files(tmp_path.as_uri(), name_batches))

    # Another task attempt may receive its rows in a different order, and a killed attempt may see truncated input.
    _, staged_names, _ = map(run_attempt, ["edcba", "abcde", "abc"])
    commit(staged_names[:2])
    commit(staged_names)
    assert [
        gzip.decompress(file.read_bytes()) for file in sorted(tmp_path.glob("*.gz"))
    ] == [b"ab", b"cd", b"e"]
    with pytest.raises(OSError):
        commit([pa.record_batch({"name": ["lost.warc.gz"]})])


def test_failed_job_output_cannot_be_read_or_overwritten(spark, tmp_path):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        warc_sink.write_members(
            spark.range(1, numPartitions=1), lambda batches: 1 / 0, f"{tmp_path}/out", 1
        )
    with pytest.raises(ValueError, match="incomplete"):
        warc.read_records(spark, f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, PAGES_SCHEMA, PAGE_ROWS), f"{tmp_path}/out")


def test_empty_input_writes_only_success_marker(spark, tmp_path):
    warc.write_archives(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")
    assert [file.name for file in tmp_path.glob("out/[!.]*")] == ["_SUCCESS"]
    assert read_payloads(spark, f"{tmp_path}/out").isEmpty()


def test_records_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.shelf.link./archives", tmp_path.as_uri())
    path = "viewfs://shelf/archives/out"
    with pytest.warns(UserWarning, match="the driver renames"):
        warc.write_archives(
            table(session, PAGES_SCHEMA, PAGE_ROWS), path, records_per_file=2
        )
    assert list(tmp_path.glob("out/*.warc.gz")) and not list(tmp_path.glob("out/*.txt"))
    assert_rows(
        read_payloads(session, path),
        [(page_id, html.encode()) for page_id, _, html in PAGE_ROWS],
    )
