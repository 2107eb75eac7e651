"""Helpers for comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphweft.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def table(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one built from a Python list, it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples of hashable values, with timestamps as epoch seconds."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in result.columns))
    )


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets: order is ignored, but duplicates count."""
    actual_counts = Counter(rows(actual))
    expected_counts = Counter(map(_normalize_value, expected))
    missing = expected_counts - actual_counts
    extra = actual_counts - expected_counts
    assert not missing and not extra, (
        f"{missing.total()} missing, such as {list(missing)[:3]}; "
        f"{extra.total()} extra, such as {list(extra)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert expected.num_rows, "An empty result would prove nothing."
    assert actual.columns == expected.column_names
    assert_rows(actual, rows(expected))


def plan_text(df: DataFrame) -> str:
    """Return the current physical plan as text."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def executed_plan(df: DataFrame) -> str:
    """Run a query and return the final plan chosen by adaptive query execution."""
    df.collect()
    return plan_text(df)


def count_scanned_rows(df: DataFrame) -> int:
    """Run a shuffle-free query and return the number of rows its scan produced before filtering."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def record_calls(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, capture: Callable
) -> list:
    """Spy on a function and return a list that collects `capture(*args, result)` for each call."""
    calls, original = [], getattr(target, name)

    def spy(*args: object) -> object:
        result = original(*args)
        calls.append(capture(*args, result))
        return result

    monkeypatch.setattr(target, name, spy)
    return calls


@contextmanager
def unreadable(folder: Path) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under a directory so that reading any of them fails."""
    original_contents = {path: path.read_bytes() for path in folder.rglob("*.parquet")}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"spoilt on purpose")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _normalize_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return f"{value.timestamp():.6f}"
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return value
