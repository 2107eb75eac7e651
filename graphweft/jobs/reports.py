"""Jobs over battle report files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from graphweft.operators.reports import parsing, standings
from graphweft.plans.frames import run_concurrently
from graphweft.sources.stored import StoredTable
from graphweft.sources.text import read_lines

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class ReportSummary:
    """Result of `summarize_report_files`; `preview` holds the first non-tutorial reports."""

    schema: DataFrame
    corrupt: DataFrame
    outside_tutorial: DataFrame
    preview: DataFrame
    summary: DataFrame


def count_matching_lines(
    spark: SparkSession, input_path: str, substrings: Sequence[str] = ("a", "b")
) -> DataFrame:
    """Count the lines of the text files at `input_path` that contain each substring."""
    return parsing.line_match_counts(read_lines(spark, input_path), substrings)


def load_reports(lines: DataFrame, output_path: str) -> DataFrame:
    """Parse lines once, write them to `output_path`, and return the stored rows.

    Reports and corrupt lines go to separate partitions, `kind=report` and `kind=corrupt`.
    """
    parsed = parsing.parse_reports(lines).selectExpr(
        "*", "if(corrupt_record IS NULL, 'report', 'corrupt') AS kind"
    )
    return StoredTable.save(parsed, output_path, partition_by=["kind"]).drop("kind")


def summarize_report_files(
    spark: SparkSession, input_path: str, output_path: str
) -> ReportSummary:
    """Summarize the JSON Lines files at `input_path`.

    Writes the parsed `reports`, their merged `schema` and the `preview` under `output_path`.
    """
    lines = read_lines(spark, input_path)
    sort_columns = ["file_name", "block", "position"]

    def load_reports_and_preview() -> tuple[DataFrame, DataFrame]:
        reports_df = load_reports(lines, f"{output_path}/reports")
        preview_df = (
            standings.exclude_tutorial(reports_df)
            .orderBy(*sort_columns)
            .limit(PREVIEW_ROWS)
        )
        return reports_df, StoredTable.save(
            preview_df.drop("corrupt_record"), f"{output_path}/preview"
        )

    (reports, preview), schema = run_concurrently(
        spark,
        load_reports_and_preview,
        lambda: StoredTable.save(parsing.infer_schema(lines), f"{output_path}/schema"),
    )
    return ReportSummary(
        schema=schema,
        corrupt=reports.where("corrupt_record IS NOT NULL").select(
            "file_name", "corrupt_record"
        ),
        outside_tutorial=standings.exclude_tutorial(reports),
        preview=preview.orderBy(*sort_columns).select(*parsing.REPORT_FIELDS),
        summary=standings.summarize_reports(reports),
    )
