"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet and reading it back. The data then survives executor loss,
and the optimizer sees its actual size when deciding whether to broadcast a join side.

Each process writes to its own new subdirectory, and only ever deletes what it wrote there.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from graphweft.filesystem import resolve_hadoop_path
from graphweft.session import get_checkpoint_dir

_lock = threading.Lock()
_own_folders: dict[str, str] = {}
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path that all executors can access."""
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        process_dir = _own_folders.setdefault(
            checkpoint_dir, f"{checkpoint_dir}/graphweft-{uuid.uuid4().hex}"
        )
    path = f"{process_dir}/{name}-{uuid.uuid4().hex}"
    _temporary_paths.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return a DataFrame that reads the stored result."""
    return _store(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_in_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize `rows` and read them back in `spark`, so that downstream queries use that session's config.

    Micro-batches of a stateful stream need this: their own session has adaptive query execution
    disabled, so their joins wouldn't split skewed partitions.
    """
    path = new_scratch_path(spark, "table")
    _store(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, metric_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and evaluate the SQL aggregate `metric_expr` in the same pass."""
    return _write_with_metric(
        rows, new_scratch_path(rows.sparkSession, "table"), metric_expr
    )


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch tables that it created."""
    path = new_scratch_path(spark, "table")
    with temporary_tables(spark):
        return _store(build(), path)


class AppendOnlyTable:
    """A scratch table for iterative appends. Unlike a chain of unions, its plan stays a single scan."""

    def __init__(self, first: DataFrame):
        self._spark = first.sparkSession
        self._schema = first.schema
        self._paths = [new_scratch_path(self._spark, "part")]
        self.rows = _store(first, self._paths[0])

    @property
    def additions(self) -> DataFrame:
        """The rows appended since the table was created, excluding the initial rows."""
        appended_paths = self._paths[1:]
        return (
            self._spark.read.schema(self._schema).parquet(*appended_paths)
            if appended_paths
            else self.rows.limit(0)
        )

    def add(self, rows: DataFrame) -> DataFrame | None:
        """Append `rows` and return their materialized copy, or None if `rows` is empty."""
        path = new_scratch_path(self._spark, "part")
        appended_df, n_appended = _write_with_metric(
            rows.select(*self._schema.names), path, "count(*)"
        )
        if not n_appended:
            return None
        self._paths.append(path)
        self.rows = self._spark.read.schema(self._schema).parquet(*self._paths)
        return appended_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            _delete_scratch_dir(spark, path)


def release_scratch(spark: SparkSession) -> None:
    """Delete all scratch tables of this process; DataFrames that read them become invalid."""
    with _lock:
        while _own_folders:
            _delete_scratch_dir(spark, _own_folders.popitem()[1])


def _store(rows: DataFrame, path: str) -> DataFrame:
    # Spark chooses broadcast joins by file size, so dictionary encoding is disabled: its compression
    # ratio is unbounded, whereas Snappy's can't much exceed 20x.
    options = {
        "parquet.enable.dictionary": "false",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    rows.write.options(**options).parquet(path, compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_with_metric(
    rows: DataFrame, path: str, metric_expr: str
) -> tuple[DataFrame, Any]:
    observation = Observation()
    stored_df = _store(rows.observe(observation, expr(f"{metric_expr} AS value")), path)
    return stored_df, observation.get["value"]


def _delete_scratch_dir(spark: SparkSession, own_path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, own_path)
    filesystem.delete(hadoop_path, True)
