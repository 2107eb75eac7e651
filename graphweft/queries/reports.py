"""Queries over battle report lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from graphweft.jobs import logs
from graphweft.jobs.reports import PREVIEW_ROWS, load_reports
from graphweft.operators.logs.records import assign_blocks
from graphweft.operators.previews import preview_cells
from graphweft.operators.reports import parsing, standings, zones
from graphweft.plans.scratch import new_scratch_path
from graphweft.sources.tables import read_table


def lines_containing(
    spark: SparkSession, data_dir: str, needles: Sequence[str] = ("a", "b")
) -> DataFrame:
    """Return the raw lines that contain each search string, with their file name and line number."""
    return parsing.lines_containing(_read_report_lines(spark, data_dir), *needles)


def preview_rows(
    spark: SparkSession,
    data_dir: str,
    n_reports: int = PREVIEW_ROWS,
    n_records: int = logs.PREVIEW_ROWS,
) -> DataFrame:
    """Preview the first non-tutorial reports and the first log records, with one row per cell."""
    reports = standings.exclude_tutorial(
        parsing.parse_reports(_read_report_lines(spark, data_dir))
    )
    records = logs.build_export_records(
        assign_blocks(read_table(spark, data_dir, "server_log_lines"))
    )
    report_cells = preview_cells(reports, ["file_name", "line_no"], n_reports)
    log_cells = preview_cells(records, ["file_name", "record_no"], n_records)
    return report_cells.selectExpr("'reports' AS preview", "*").union(
        log_cells.selectExpr("'log_records'", "*")
    )


def report_typed_rows(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Load the lines into a typed table, quarantine corrupt lines, and return both valid and corrupt rows."""
    return load_reports(
        _read_report_lines(spark, data_dir),
        store_path or new_scratch_path(spark, "reports"),
    )


def report_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of all reports to expose extra fields and type drift."""
    return parsing.infer_schema(_read_report_lines(spark, data_dir))


def reports_excluding_map(
    spark: SparkSession, data_dir: str, excluded: str = standings.TUTORIAL_MAP
) -> DataFrame:
    """Return all reports with a non-null map other than `excluded`."""
    reports = parsing.parse_reports(_read_report_lines(spark, data_dir))
    return standings.exclude_tutorial(reports, excluded).drop("corrupt_record")


def alliance_map_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all alliances on each map by attack count."""
    reports = parsing.parse_reports(
        _read_report_lines(spark, data_dir), ["map", "user_alliance", "user_name"]
    )
    return standings.rank_alliances_per_map(reports)


def battle_zones(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cluster the battle coordinates on each map into zones."""
    return zones.cluster_battle_zones(
        parsing.parse_reports(_read_report_lines(spark, data_dir), ["map", "x", "y"]), k
    )


def _read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "battle_report_lines")
