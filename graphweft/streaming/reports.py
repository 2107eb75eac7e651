"""Streaming jobs over battle reports."""

from pyspark.sql import DataFrame

from graphweft.operators.reports.parsing import parse_reports
from graphweft.operators.reports.standings import attacks_per_alliance
from graphweft.sources.stored import KeyedTable, StoredTable
from graphweft.streaming.runner import (
    DEFAULT_TRIGGER_SECONDS,
    StreamJob,
    batch_token,
    start_query,
)

_COUNT_SCHEMA = "user_alliance STRING, n_attacks BIGINT"
_CORRUPT_SCHEMA = "file_name STRING, line_no BIGINT, corrupt_record STRING"


def count_attacks(
    lines: DataFrame,
    store_path: str,
    checkpoint: str,
    interval: float | None = DEFAULT_TRIGGER_SECONDS,
) -> StreamJob:
    """Maintain non-tutorial attack counts per alliance; corrupt lines go to the side output."""
    spark = lines.sparkSession
    counts_table = KeyedTable(
        spark, f"{store_path}/attacks", _COUNT_SCHEMA, ["user_alliance"]
    )
    quarantine_table = StoredTable(
        spark, f"{store_path}/corrupt_lines", _CORRUPT_SCHEMA
    )
    reports_df = parse_reports(lines, ["map", "user_alliance"])
    queries = [
        start_query(
            attacks_per_alliance(reports_df),
            lambda updates_df, _: counts_table.upsert(updates_df),
            f"{checkpoint}/attacks",
            interval,
            "update",
        ),
        start_query(
            reports_df.where("corrupt_record IS NOT NULL"),
            lambda batch_df, batch_id: quarantine_table.append(
                batch_df, batch_token(batch_df, batch_id)
            ),
            f"{checkpoint}/corrupt_lines",
            interval,
        ),
    ]
    return StreamJob(queries, counts_table.read, quarantine_table.read)
