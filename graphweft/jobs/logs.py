"""Batch jobs for server logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from graphweft.operators.logs.records import (
    assemble_records,
    assign_blocks,
    parse_records,
    build_record_table,
)
from graphweft.sources.stored import KeyedTable, StoredTable
from graphweft.sources.text import read_lines

PREVIEW_ROWS = 5

_JSON_RECORD_SCHEMA = (
    "file_name STRING, record_no BIGINT, date STRING, time STRING, level STRING, thread STRING, "
    "label STRING, message STRING, status STRING"
)
_TABLE_RECORD_SCHEMA = (
    "file_name STRING, first_line_no BIGINT, ts TIMESTAMP, level STRING, thread STRING, "
    "label STRING, message STRING, n_lines BIGINT, status STRING"
)


def open_json_record_table(spark: SparkSession, path: str) -> StoredTable:
    """Open an append-only JSON Lines table of log records, in which any reader sees each record exactly once."""
    return StoredTable(
        spark, path, _JSON_RECORD_SCHEMA, file_format="json", merge_every=None
    )


def build_export_records(lines: DataFrame, separator: str = "\n") -> DataFrame:
    """Assemble (file_name, block, position, line) rows into log records with the JSON export schema."""
    records = parse_records(assemble_records(lines), separator, keep_pipes=False)
    return records.select(*StructType.fromDDL(_JSON_RECORD_SCHEMA).names)


def log_files_to_json(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Parse log files into records, write them as JSON Lines and return the written records.

    `output_path` must not already exist, so an export is never mixed with an earlier one.
    """
    build_export_records(read_lines(spark, input_path)).write.json(
        output_path, mode="errorifexists"
    )
    return spark.read.schema(_JSON_RECORD_SCHEMA).json(output_path)


def preview(records: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` records, ordered by file name and record number."""
    return records.orderBy("file_name", "record_no").limit(n)


def load_record_table(lines: DataFrame, table_path: str) -> DataFrame:
    """Upsert the records of complete log files, given as (file_name, line_no, line), and return the table.

    Reloading a file replaces its existing records.
    """
    table = KeyedTable(
        lines.sparkSession, table_path, _TABLE_RECORD_SCHEMA, ["file_name"]
    )
    table.upsert(build_record_table(assemble_records(assign_blocks(lines))))
    return table.read()
