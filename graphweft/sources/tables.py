"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from graphweft.sources.skipped import report_skipped

NUMBERED_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
TRIPLES_SCHEMA = "graph_iri STRING, s STRING, p STRING, o STRING, o_kind STRING, lang STRING, datatype STRING"

SCHEMAS = {
    "view_events": (
        "event_id BIGINT, object_label STRING, object_id BIGINT, user_id BIGINT, view_ts BIGINT, "
        "received_at TIMESTAMP"
    ),
    "object_commands": (
        "command_id BIGINT, object_label STRING, object_id BIGINT, command STRING, "
        "issued_at TIMESTAMP"
    ),
    "graph_requests": (
        "request_id BIGINT, request_kind STRING, object_label STRING, object_id BIGINT, "
        "user_id BIGINT, dates ARRAY<STRING>, page_start INT, page_size INT, "
        "exclude_ids ARRAY<BIGINT>, asked_at TIMESTAMP"
    ),
    "battle_report_lines": NUMBERED_LINES_SCHEMA,
    "server_log_lines": NUMBERED_LINES_SCHEMA,
    "core_triples": TRIPLES_SCHEMA,
    "menu_triples": TRIPLES_SCHEMA,
    "ontology_docs": "doc_id BIGINT, url STRING, fetched_at TIMESTAMP, body STRING",
    "ontology_lookups": "lookup_id BIGINT, lookup_kind STRING, term STRING",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files from `input_dir` with the declared schema of `table_name`.

    Files that Spark skips as hidden are reported each time the stream is opened.
    """
    report_skipped(spark, input_dir)
    return file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(input_dir)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its modification time.

    By default, Spark ignores files more than a week older than the newest one, which can drop files
    delivered by a backfill or `cp -p`. The trade-off is that the query tracks every file name indefinitely.
    """
    return spark.readStream.option("maxFileAge", "365000d")
