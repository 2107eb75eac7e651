"""Queries over numbered server log lines."""

from pyspark.sql import DataFrame, SparkSession

from graphweft.jobs.logs import load_record_table
from graphweft.operators.logs import activity, records
from graphweft.plans.scratch import new_scratch_path
from graphweft.sources.tables import read_table


def log_record_table(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Store and return the log records, with parsed timestamps and untruncated messages."""
    return load_record_table(
        _read_log_lines(spark, data_dir),
        store_path or new_scratch_path(spark, "records"),
    )


def log_record_search(
    spark: SparkSession, data_dir: str, needle: str = "timeout"
) -> DataFrame:
    """Return the full multi-line records in which any line contains `needle`."""
    assembled = records.assemble_records(
        records.assign_blocks(_read_log_lines(spark, data_dir))
    )
    return records.search_records(assembled, needle)


def log_session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open time, close time and duration of each player session."""
    return activity.session_durations(_read_log_lines(spark, data_dir))


def log_snapshot_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot duration statistics for each game map."""
    return activity.snapshot_durations(_read_log_lines(spark, data_dir))


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log message templates, with their counts and first and last timestamps."""
    return activity.message_templates(_read_log_lines(spark, data_dir))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "server_log_lines")
