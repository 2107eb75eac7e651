"""Streaming jobs over server logs."""

from pyspark.sql import DataFrame, SparkSession

from graphweft.jobs.logs import build_export_records, open_json_record_table
from graphweft.operators.logs.activity import hourly_level_counts
from graphweft.operators.logs.fragments import (
    FRAGMENT_KEY,
    FRAGMENT_SCHEMA,
    stream_fragment_updates,
    whole_records,
)
from graphweft.sources.skipped import (
    REPORT_INTERVAL_SECONDS,
    report_skipped_periodically,
)
from graphweft.sources.stored import KeyedTable
from graphweft.sources.text import stream_lines, with_positions
from graphweft.streaming.runner import (
    DEFAULT_TRIGGER_SECONDS,
    BatchHandler,
    StreamJob,
    batch_token,
    start_query,
)
from graphweft.streaming.state import with_rocksdb_state_store

_COUNT_SCHEMA = "server STRING, hour_start TIMESTAMP, n_records BIGINT, n_warnings BIGINT, n_errors BIGINT"


def convert_log_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint: str,
    interval: float | None = DEFAULT_TRIGGER_SECONDS,
    on_batch: BatchHandler | None = None,
    separator: str = "",
    max_files: int | None = None,
    report_seconds: float = REPORT_INTERVAL_SECONDS,
) -> StreamJob:
    """Watch a directory for complete log files and append their records to a JSON Lines table.

    The lines of a record are joined with `separator`. `on_batch` is called with each micro-batch's
    records and ID, and is called again on replay. Files that Spark skips as hidden are reported at
    startup and then roughly every `report_seconds`, independently of batch processing.
    """
    output_table = open_json_record_table(spark, output_path)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        written_df = output_table.append(
            build_export_records(with_positions(lines), separator),
            batch_token(lines, batch_id),
        )
        if on_batch:
            on_batch(written_df, batch_id)

    query = start_query(
        stream_lines(spark, input_path, max_files), process_batch, checkpoint, interval
    )
    if interval is not None:
        report_skipped_periodically(spark, query, input_path, report_seconds)
    return StreamJob([query], output_table.read)


def count_levels(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    interval: float | None = DEFAULT_TRIGGER_SECONDS,
) -> StreamJob:
    """Maintain record, warning and error counts per server and event-time hour.

    No watermark is set because late lines must not be dropped; state holds one row per server and hour.
    """
    table = KeyedTable(
        lines.sparkSession, table_path, _COUNT_SCHEMA, ["server", "hour_start"]
    )
    query = start_query(
        hourly_level_counts(lines),
        lambda counts_df, _: table.upsert(counts_df),
        checkpoint,
        interval,
        "update",
    )
    return StreamJob([query], table.read)


def merge_fragments(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    interval: float | None = DEFAULT_TRIGGER_SECONDS,
) -> StreamJob:
    """Maintain a table of log records assembled from out-of-order (file_name, line_no, line) rows.

    A late line may extend a stored record or, if it is a header, split one. Records that can still change
    are held in RocksDB state, keyed by file and block. Each micro-batch looks up only its own blocks and
    upserts only the changed records, without reading the stored table.
    """
    table = KeyedTable(lines.sparkSession, table_path, FRAGMENT_SCHEMA, FRAGMENT_KEY)
    query = start_query(
        with_rocksdb_state_store(stream_fragment_updates(lines)),
        lambda fragments_df, _: table.upsert(fragments_df, delete_when="n_lines = 0"),
        checkpoint,
        interval,
        "update",
    )
    return StreamJob([query], lambda: whole_records(table.read()))
