"""Test that streaming results match batch results across restarts and replays. All input is synthetic."""

import os
import random
import threading
import time
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from graphweft.jobs.view_graph import GraphStore
from graphweft.operators.logs import activity, records
from graphweft.operators.reports import parsing, standings
from graphweft.operators.views import events
from graphweft.sources import skipped
from graphweft.sources.skipped import SkippedFileWarning
from graphweft.sources.tables import NUMBERED_LINES_SCHEMA, SCHEMAS, stream_table
from graphweft.streaming import logs, reports, views
from tests import odd_rows
from tests.support import assert_rows, rows, table, unreadable


@pytest.fixture
def run(spark, tmp_path):
    """Stream a table's edge-case rows, in random order, as two micro-batches; return the job and the full input.

    After the first micro-batch, its commit file is deleted from the checkpoint to simulate a
    crash just before the commit, so the restart replays that batch.
    """

    def run_with_replay(start_job, table_name):
        input_rows = odd_rows.TABLES[table_name]()
        random.Random(0).shuffle(input_rows)
        for batch in (input_rows[::2], input_rows[1::2]):
            for commit_file in tmp_path.glob("progress/**/commits/*"):
                commit_file.unlink()
            table(spark, SCHEMAS[table_name], batch).write.mode("append").parquet(
                f"{tmp_path}/in"
            )
            stream_df = stream_table(spark, f"{tmp_path}/in", table_name)
            job = start_job(
                stream_df, f"{tmp_path}/store", f"{tmp_path}/progress", interval=None
            )
            job.wait()
        assert [progress.batchId for progress in job.queries[0].recentProgress] == [
            0,
            1,
        ]
        return job, table(spark, SCHEMAS[table_name], input_rows)

    return run_with_replay


def test_view_ingest(run):
    job, input_df = run(views.ingest_views, "view_events")
    assert_rows(
        job.result(),
        rows(events.valid_views(input_df).select(job.result().columns).distinct()),
    )
    assert_rows(job.side_output(), rows(events.invalid_views(input_df)))
    march_views = [
        (1, 1, 30),
        (1, 1, 31),
        (1, 2, 30),
        (1, 3, 31),
        (2, 2, 29),
        (2, 3, 29),
        (2**62, -1, 31),
    ]
    assert_rows(
        job.result()
        .where("object_label = 'kit'")
        .select("object_id", "user_id", "view_date"),
        [
            (2, 1, date(1970, 1, 1)),
            (-3, -1, date(2025, 5, 5)),
            *((o, u, date(2024, 3, d)) for o, u, d in march_views),
        ],
    )


def test_object_status(run):
    job, input_df = run(views.track_status, "object_commands")
    latest_status = [
        (1, False, -1),
        (2, True, -3),
        (7, False, -6),
        (8, False, -8),
        (9, True, -9),
    ]
    assert_rows(job.result().select("object_id", "hidden", "command_id"), latest_status)
    assert_rows(job.side_output(), rows(events.invalid_commands(input_df)))


def test_weekly_viewers(run):
    job, _ = run(views.count_weekly_viewers, "view_events")
    week_1 = date(2024, 3, 24)
    week_2 = date(2024, 3, 31)
    assert_rows(
        job.result().where("object_label = 'kit'").drop("object_label"),
        [
            (1, week_1, 2),
            (1, week_2, 2),
            (2, week_1, 1),
            (2**62, week_2, 1),
            (-3, date(2025, 5, 4), 1),
        ],
    )
    assert_rows(
        job.side_output().where("reason = 'late'").select("event_id"), [(-5,), (-7,)]
    )


def test_alliance_attacks(run):
    job, input_df = run(reports.count_attacks, "battle_report_lines")
    assert_rows(
        job.result(),
        rows(standings.attacks_per_alliance(parsing.parse_reports(input_df))),
    )
    assert_rows(job.result(), [('é "A"', 1), ("", 1), (None, 1)])
    assert_rows(job.side_output().select("line_no"), [(5,), (6,), (7,), (8,)])


def test_level_counts(run):
    job, input_df = run(logs.count_levels, "server_log_lines")
    assert_rows(job.result(), rows(activity.hourly_level_counts(input_df)))
    hour = datetime(2024, 3, 7, 9, tzinfo=UTC)
    assert_rows(
        job.result(), [("odd", hour, 26, 24, 2), ("lonely.log", hour, 13, 12, 1)]
    )


def test_merge_fragments(run):
    job, input_df = run(logs.merge_fragments, "server_log_lines")
    expected = records.search_records(
        records.assemble_records(records.assign_blocks(input_df)), ""
    )
    assert_rows(job.result().drop("has_header"), rows(expected.drop("n_matching")))
    assert job.result().where("NOT has_header").count() == 4
    multiline_df = job.result().where("file_name = 'odd/a b+c%.log' AND n_lines > 1")
    assert_rows(
        multiline_df.select("first_line_no", "has_header", "n_lines"),
        [(1, False, 2), (3, True, 4), (7, True, 2), (14, True, 2), (22, True, 2)],
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a stream's source, process all available input, and return the job."""

    def append_and_process(start_job, name, input_rows):
        table(spark, SCHEMAS[name], input_rows).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        job = start_job(
            stream_table(spark, f"{tmp_path}/in", name),
            f"{tmp_path}/store",
            f"{tmp_path}/progress",
            None,
        )
        job.wait()
        return job

    return append_and_process


def make_view_events(*users):
    return [
        (
            user,
            "job",
            1,
            user,
            odd_rows.SUNDAY_TS + user,
            odd_rows.at(odd_rows.SUNDAY_TS),
        )
        for user in users
    ]


def test_late_lines_update_records_without_reading_stored_rows(
    spark, deliver, tmp_path
):
    def make_lines(file_name, *line_numbers):
        return [
            (file_name, n, f"7 Mar 2024 {n}" if n % 10 == 0 else str(n))
            for n in line_numbers
        ]

    initial_lines = make_lines("a", 3, 4, 11, 20, 21, 35, 70_001) + make_lines(
        "complete", *range(2000)
    )
    late_lines = make_lines("a", 0, 2, 30, 21, 40_000) + make_lines("complete", 10, 11)
    deliver(logs.merge_fragments, "server_log_lines", initial_lines)
    with unreadable(tmp_path / "store"):
        job = deliver(logs.merge_fragments, "server_log_lines", late_lines)

    expected = [
        (0, "0 2 3 4 11"),
        (20, "20 21"),
        (30, "30 35"),
        (40_000, "40000 70001"),
    ]
    records_df = (
        job.result().where("file_name = 'a'").select("first_line_no", "record_text")
    )
    assert_rows(
        records_df,
        [
            (line_no, "7 Mar 2024 " + text.replace(" ", "\n"))
            for line_no, text in expected
        ],
    )
    assert_rows(
        job.result().where("file_name = 'complete'").groupBy("n_lines").count(),
        [(10, 200)],
    )
    last_commit_df = spark.read.parquet(str(max((tmp_path / "store").glob("commit=*"))))
    assert_rows(last_commit_df.select("file_name").distinct(), [("a",)])
    state_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/progress")
        .where("key.file_name = 'complete'")
    )
    assert_rows(state_df.selectExpr("size(value.groupState.lines)"), [(10,)])


def test_view_micro_batch_reads_no_stored_rows_even_after_batch_loads(
    spark, deliver, tmp_path
):
    store = GraphStore(spark, f"{tmp_path}/store")
    store.merge(table(spark, SCHEMAS["view_events"], make_view_events(*range(500))))
    deliver(views.ingest_views, "view_events", make_view_events(499, 500))
    store.merge(table(spark, SCHEMAS["view_events"], make_view_events(500, 501, 502)))
    deliver(views.ingest_views, "view_events", make_view_events(501, 503))
    with unreadable(tmp_path / "store"):
        job = deliver(
            views.ingest_views,
            "view_events",
            make_view_events(7, 500, 502, 503, 504, 504),
        )
    for stored_df in (job.result(), store.read_audience()):
        assert_rows(stored_df.select("user_id"), [(user,) for user in range(505)])


def test_batch_load_between_failure_and_replay_adds_no_duplicate_views(
    spark, deliver, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="ingest"):
        patch.delattr(GraphStore, "ingest")
        deliver(views.ingest_views, "view_events", make_view_events(1, 2))
    GraphStore(spark, f"{tmp_path}/store").merge(
        table(spark, SCHEMAS["view_events"], make_view_events(2, 3))
    )
    job = deliver(views.ingest_views, "view_events", make_view_events(1, 3, 4))
    assert_rows(job.result().select("user_id"), [(1,), (2,), (3,), (4,)])


def test_weekly_counts_update_without_reading_stored_rows(deliver, tmp_path):
    deliver(views.count_weekly_viewers, "view_events", make_view_events(*range(500)))
    with unreadable(tmp_path / "store"):
        job = deliver(
            views.count_weekly_viewers, "view_events", make_view_events(7, 500)
        )
    assert_rows(job.result(), [("job", 1, date(2024, 3, 31), 501)])


def test_late_hidden_file_is_reported_outside_the_micro_batch_thread(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    paths = [f"{tmp_path}/{name}" for name in ("in", "out", "progress")]
    batch_threads = set()
    listing_threads = set()
    reported = threading.Event()
    original_report = skipped.report_skipped

    def spy_report_skipped(*args):
        listing_threads.add(threading.get_ident())
        file_exists = (tmp_path / "in" / "_late.log").exists()
        original_report(*args)
        if file_exists:
            reported.set()

    monkeypatch.setattr(skipped, "report_skipped", spy_report_skipped)
    with pytest.warns(SkippedFileWarning, match="_late.log"):
        job = logs.convert_log_files(
            spark,
            *paths,
            0.5,
            lambda *_: batch_threads.add(threading.get_ident()),
            report_seconds=0,
        )
        for name in ("_late.log", "a.log"):
            (tmp_path / "in" / name).write_text("a line")
        job.queries[0].processAllAvailable()
        reported.wait(60)
        job.stop()
    assert batch_threads and listing_threads and not batch_threads & listing_threads


def backdate_file(path, days):
    timestamp = time.time() - days * odd_rows.DAY
    os.utime(path, (timestamp, timestamp))


def test_month_old_parquet_file_is_read_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for days in (0, 30, None):
        if days is not None:
            line = (
                f"{days}.jsonl",
                1,
                f'{{"map": "1", "user_alliance": "{days} days"}}',
            )
            pq.write_table(
                table(spark, NUMBERED_LINES_SCHEMA, [line]).toArrow(),
                tmp_path / "in" / f"{days}.parquet",
            )
            backdate_file(tmp_path / "in" / f"{days}.parquet", days)
        stream_df = stream_table(spark, f"{tmp_path}/in", "battle_report_lines")
        counts = reports.count_attacks(
            stream_df, f"{tmp_path}/store", f"{tmp_path}/progress", None
        ).wait()
    assert_rows(counts, [("0 days", 1), ("30 days", 1)])


def test_month_old_log_file_is_read_exactly_once_and_hidden_file_is_reported(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "_hidden.log").write_text("unread")
    paths = [f"{tmp_path}/{name}" for name in ("in", "out", "progress")]
    for days in (0, 30, None):
        if days is not None:
            (tmp_path / "in" / f"{days}.log").write_text(f"{days} days")
            backdate_file(tmp_path / "in" / f"{days}.log", days)
        with pytest.warns(SkippedFileWarning, match="_hidden.log"):
            logs.convert_log_files(spark, *paths, interval=None).wait()
    assert_rows(
        spark.read.json(paths[1]).select("message"), [("0 days",), ("30 days",)]
    )


def test_log_conversion_recovers_from_a_failed_batch(spark, tmp_path):
    header = "7 Mar 2024 | 09:15:00,120 | INFO  | tick-1 | world |     | "
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.log").write_text(f"{header}first \n more\n")
    (tmp_path / "in" / "b.log").write_text(f"orphan\r\n{header}second")
    paths = [f"{tmp_path}/{name}" for name in ("in", "out", "progress")]
    batch_counts = []

    def fail_batch(batch_df, batch_id):
        raise RuntimeError("stopped after writing")

    with pytest.raises(Exception, match="stopped after writing"):
        logs.convert_log_files(spark, *paths, interval=None, on_batch=fail_batch).wait()

    (tmp_path / "in" / "c.log").write_text(f"{header}third\n")
    job = logs.convert_log_files(
        spark,
        *paths,
        interval=0.5,
        on_batch=lambda batch_df, batch_id: batch_counts.append(
            (batch_id, batch_df.count())
        ),
    )
    job.queries[0].processAllAvailable()
    job.stop()
    assert batch_counts == [(0, 3), (1, 1)]
    assert_rows(
        job.result().select("file_name", "record_no", "message"),
        [
            ("a.log", 1, "first  more"),
            ("b.log", 0, "orphan"),
            ("b.log", 1, "second"),
            ("c.log", 1, "third"),
        ],
    )


def test_stream_table_reports_hidden_files_but_not_marker_files(spark, tmp_path):
    for name in ("_backfill.parquet", "_SUCCESS"):
        (tmp_path / name).touch()
    with pytest.warns(SkippedFileWarning, match="_backfill.parquet") as caught_warnings:
        stream_table(spark, str(tmp_path), "view_events")
    assert (
        sum(warning.category is SkippedFileWarning for warning in caught_warnings) == 1
    )
