"""Tests for log file parsing, the record table and snapshot durations. All log lines are synthetic."""

import json
from collections import defaultdict

import pytest

from graphweft.jobs import logs as jobs
from graphweft.queries import logs, logs_sql
from graphweft.sources.skipped import SkippedFileWarning
from graphweft.sources.tables import NUMBERED_LINES_SCHEMA
from graphweft.sources.text import number_lines, read_lines
from tests.support import assert_rows, executed_plan, rows, run_sql, settings, table

FIELDS = ("7 Mar 2024", "09:15:00,120", "INFO", "tick-1", "world")
NULL_FIELDS = (None,) * 5


def make_header_line(message):
    return f"7 Mar 2024 | 09:15:00,120 | INFO  | tick-1 | world |     | {message}"


@pytest.mark.parametrize("split_bytes", ["97", "1m"])
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    stack_trace = [f"\tat frame {i}" for i in range(40)]
    lines = ["orphan", "", make_header_line("a | cut"), *stack_trace, ""]
    lines += [make_header_line("lone\rreturn "), " 09:15:00,120", make_header_line("")]
    files = {
        "lf.log": "\n".join(lines) + "\n",
        "node 1/é+%20.log": "\r\n".join(lines),
        "empty.log": "",
    }
    for name, text in files.items():
        (tmp_path / "in put" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in put" / name).write_bytes(text.encode())
    expected_records = [
        (0, *NULL_FIELDS, "orphan\n", "orphan"),
        (1, *FIELDS, "\n".join(["a", *stack_trace, ""]), "ok"),
        (2, *FIELDS, "lone\rreturn ", "ok"),
        (3, *NULL_FIELDS, " 09:15:00,120", "malformed"),
        (4, *FIELDS, "", "ok"),
    ]
    non_empty_files = list(files)[:2]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        written_df = jobs.log_files_to_json(
            spark, f"{tmp_path}/in put", f"{tmp_path}/out"
        )
        numbered_df = number_lines(read_lines(spark, f"{tmp_path}/in put/lf.log"))
    assert_rows(
        written_df,
        [(name, *record) for name in non_empty_files for record in expected_records],
    )
    assert_rows(numbered_df, [("lf.log", *line) for line in enumerate(lines, 1)])
    assert rows(jobs.preview(written_df)) == [
        ("lf.log", *record) for record in expected_records
    ]

    json_lines = [
        line
        for part in tmp_path.glob("out/*.json")
        for line in part.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["record_no"] for line in json_lines) == sorted(
        [0, 1, 2, 3, 4] * 2
    )


def test_export_fails_if_output_already_exists(spark, tmp_path):
    (tmp_path / "a.log").write_text(make_header_line("once"))
    jobs.log_files_to_json(spark, f"{tmp_path}/a.log", f"{tmp_path}/out")
    with pytest.raises(Exception, match="already exists"):
        jobs.log_files_to_json(spark, f"{tmp_path}/a.log", f"{tmp_path}/out")
    assert_rows(spark.read.json(f"{tmp_path}/out").select("message"), [("once",)])


def test_warns_about_hidden_files_but_not_marker_files(spark, tmp_path):
    hidden_paths = ["_u.log", "node/.v.log", "_old"]
    for name in (
        "a.log",
        *hidden_paths[:2],
        "_old/_w.log",
        "_SUCCESS",
        "node/.b.log.crc",
        "_temporary/0/_x",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("line")
    with pytest.warns(SkippedFileWarning) as caught:
        assert_rows(read_lines(spark, str(tmp_path)).select("file_name"), [("a.log",)])
    messages = [
        str(warning.message)
        for warning in caught
        if warning.category is SkippedFileWarning
    ]
    assert sorted(message.split()[0] for message in messages) == sorted(
        f"file:{tmp_path}/{n}" for n in hidden_paths
    )


def test_reloading_a_file_overwrites_its_records(spark, tmp_path):
    initial_rows = [
        ("a", 1, make_header_line("old")),
        ("a", 2, make_header_line("gone")),
        ("b", 1, make_header_line("kept")),
    ]
    jobs.load_record_table(
        table(spark, NUMBERED_LINES_SCHEMA, initial_rows), str(tmp_path)
    )
    stored_df = jobs.load_record_table(
        table(spark, NUMBERED_LINES_SCHEMA, [("a", 5, make_header_line("new"))]),
        str(tmp_path),
    )
    assert_rows(stored_df.select("file_name", "message"), [("a", "new"), ("b", "kept")])


def test_records_are_assembled_in_a_single_scan(spark, data_dir):
    assert executed_plan(logs.log_record_search(spark, data_dir)).count("FileScan") == 1


@pytest.mark.parametrize("scale", ["odd rows", "sf0.1"])
def test_snapshot_duration_percentiles_are_within_error_bounds(
    spark, data_dir, samples, scale
):
    input_dir = data_dir if scale == "odd rows" else str(samples / scale)
    durations = defaultdict(list)
    for name, ms in sorted(rows(run_sql(input_dir, logs_sql.SAVE_DURATIONS))):
        durations[name].append(ms)
    actual = rows(logs.log_snapshot_durations(spark, input_dir))
    assert sorted(row[:3] for row in actual) == [
        (name, len(ms), ms[-1]) for name, ms in durations.items()
    ]
    for name, n, _, *percentiles in actual:
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [rank for rank, ms in enumerate(durations[name], 1) if ms == value]
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)
