"""Read text files as DataFrames of lines, preserving the source file name and line order."""

from pyspark.sql import DataFrame, SparkSession

from graphweft.filesystem import get_directory_depth
from graphweft.plans.ranking import rank_all
from graphweft.sources.skipped import report_skipped
from graphweft.sources.tables import file_stream_reader

# Split on LF only, so a standalone carriage return is preserved as part of the line.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_LINE_EXPR = r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a directory tree as (file_name, block, position, line).

    `file_name` is relative to the directory. Large files are split across tasks, one `block` per split;
    (block, position) orders the lines within a file. Supports LF, CRLF and a missing trailing newline.
    """
    report_skipped(spark, path)
    return with_positions(
        _select_line_columns(spark.read.text(path, **_READ_OPTIONS), path)
    )


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream files from a directory tree as (file_name, block, line). Files must be complete on arrival.

    Apply `with_positions` to each micro-batch before any operation that reorders its rows.
    """
    report_skipped(spark, path)
    reader = file_stream_reader(spark)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _select_line_columns(reader.text(path, **_READ_OPTIONS), path)


def with_positions(lines_df: DataFrame) -> DataFrame:
    """Add a `position` column that records the scan order of the lines."""
    return lines_df.selectExpr(
        "file_name", "block", "monotonically_increasing_id() AS position", "line"
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Convert the output of `read_lines` to (file_name, line_no, line) with 1-based line numbers."""
    ranked_df = rank_all(lines_df, ["file_name"], ["block", "position"])
    return ranked_df.selectExpr("file_name", "rank AS line_no", "line")


def _select_line_columns(raw_df: DataFrame, root_path: str) -> DataFrame:
    prefix_pattern = f"^[^/]*(//[^/]*)?(/[^/]+){{{get_directory_depth(raw_df.sparkSession, root_path)}}}/"
    encoded_path_expr = f"regexp_replace(_metadata.file_path, '{prefix_pattern}', '')"
    return raw_df.selectExpr(
        f"url_decode(replace({encoded_path_expr}, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        _LINE_EXPR,
    )
