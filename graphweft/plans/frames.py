"""Helpers for combining DataFrames and running independent actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from graphweft.functions.sql_text import quoted


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_names_table(spark: SparkSession, column: str, *names: str) -> DataFrame:
    """Create a small single-column DataFrame with one row per distinct name."""
    values = ", ".join(f"({quoted(name)})" for name in dict.fromkeys(names))
    return (
        spark.sql(f"VALUES {values}").toDF(column)
        if names
        else create_empty_table(spark, f"{column} STRING")
    )


def union_all(*dfs: DataFrame, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates; `pad` fills missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys so that adaptive query execution (AQE) can split hot partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same keys, before or after the
    join, would silently prevent that. Passing the keys through a generator hides their partitioning
    from the planner.
    """
    key_list = ", ".join(keys)
    barrier_exprs = (f"inline(array(struct({key_list})))", f"* EXCEPT ({key_list})")
    return rows.join(other.selectExpr(*barrier_exprs), list(keys), how).selectExpr(
        *barrier_exprs
    )


def with_match_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether `other` has a row with the same keys."""
    matches = other.selectExpr(*keys, f"true AS {flag_column}").distinct()
    return skew_join(rows, matches, keys, "left").selectExpr(
        *rows.columns, f"{flag_column} IS NOT NULL AS {flag_column}"
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table fits the auto-broadcast threshold, so joins need not shuffle it."""
    threshold_bytes = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        <= threshold_bytes
    )


def find_missing_rows(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the records in the materialized `rows` whose keys are not in `table`.

    When `rows` is small enough to broadcast, the semi join lets Spark scan `table` without
    shuffling it.
    """
    return rows.join(table.join(rows, list(keys), "left_semi"), list(keys), "left_anti")


def with_group_total(rows: DataFrame, keys: Sequence[str], agg_expr: str) -> DataFrame:
    """Add the aliased SQL aggregate `agg_expr`, computed over each row's group; keys must be non-null.

    A window would move each group into a single task, whereas `groupBy` applies partial aggregation
    before the shuffle.
    """
    return skew_join(rows, aggregate(rows, keys, agg_expr), keys)


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and evaluate aliased SQL aggregates."""
    return rows.groupBy(*keys).agg(*map(expr, agg_exprs))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism before a step that is expensive relative to its input size.

    AQE would otherwise coalesce the small partitions into a few overloaded tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
