"""Skew-resistant ranking and running aggregates that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, struct, xxhash64

from graphweft.plans.frames import get_shuffle_partitions
from graphweft.plans.scratch import materialize

SortOrder = Sequence[Column | str]

# Up to this rank, Spark applies the window group limit within each task before the shuffle.
NATIVE_LIMIT = 1000
# Groups with a rank limit up to this value are ranked separately from those with larger limits.
MAX_SHALLOW_RANK = 100
# Maximum number of rows per group that may reach the final task of a salted ranking.
MAX_FINALISTS = 2_000_000


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    k: int,
    depth: str | None = None,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in a `rank` column.

    `order` must be a total order within each group. `depth` names a column that lowers `k` per group;
    a few groups with large limits don't prevent the others from being pruned before the shuffle.
    """
    if depth and k > NATIVE_LIMIT:
        shallow_df = _top_k(
            df.where(f"{depth} <= {MAX_SHALLOW_RANK}"),
            group_cols,
            order,
            min(k, MAX_SHALLOW_RANK),
            depth,
        )
        return shallow_df.unionByName(
            _top_k(
                df.where(f"{depth} > {MAX_SHALLOW_RANK}"), group_cols, order, k, depth
            )
        )
    return _top_k(df, group_cols, order, k, depth)


def _top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    k: int,
    depth: str | None,
) -> DataFrame:
    rank_filter = f"rank <= {k}" + (f" AND rank <= {depth}" if depth else "")

    def rank_and_filter(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("rank", row_number).where(rank_filter)

    if k > NATIVE_LIMIT:
        n_salts = get_shuffle_partitions(df.sparkSession)
        if k * n_salts > MAX_FINALISTS:
            return rank_all(df, group_cols, order).where(rank_filter)
        df = rank_and_filter(df, *group_cols, pmod(xxhash64(*df.columns), lit(n_salts)))
    return rank_and_filter(df, *group_cols).withColumn(
        "rank", expr("CAST(rank AS BIGINT)")
    )


def join_top_ranks(
    requests: DataFrame, ranked: DataFrame, keys: Sequence[str], depth: str
) -> DataFrame:
    """Join each request to the rows of its key whose `rank` is at most the request's `depth` column.

    The rank's order of magnitude is part of the join key, so a request for ten rows isn't compared
    with the thousands that another request with the same key needs.
    """
    bucketed_requests = requests.selectExpr(
        "*", f"explode(sequence(1, length(hex({depth})))) AS _digits"
    )
    bucketed_ranks = ranked.selectExpr("*", "length(hex(rank)) AS _digits")
    return (
        bucketed_requests.join(bucketed_ranks, [*keys, "_digits"])
        .where(f"rank <= {depth}")
        .drop("_digits")
    )


def rank_all(df: DataFrame, group_cols: Sequence[str], order: SortOrder) -> DataFrame:
    """Number all rows of each group from 1 in a `rank` column."""
    return with_running_aggregates(
        df.withColumn("rank", expr("1L")), group_cols, order, sums=["rank"]
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sum or maximum within each group.

    Rows are range-partitioned, so a large group spans many tasks. Each partition is aggregated
    independently and then combined with the totals of the preceding partitions. The partitioned
    rows are materialized first because the range boundaries come from sampling.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    # Wrapping the group keys in a struct makes the join null-safe.
    partitioned = partitioned.withColumn("_group", struct(*group_cols))
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    frame_start = Window.unboundedPreceding

    preceding_window = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(frame_start, -1)
    )
    preceding_totals = (
        partitioned.groupBy("_group", "_range")
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .withColumns(
            {
                f"_earlier_{name}": func(name).over(preceding_window)
                for name, func in agg_funcs.items()
            }
        )
        .drop(*agg_funcs)
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order)
        .rowsBetween(frame_start, 0)
    )
    combined_cols = {
        name: expr(f"{name} + coalesce(_earlier_{name}, 0)") for name in sums
    }
    combined_cols |= {
        name: expr(f"greatest({name}, _earlier_{name})") for name in maxima
    }
    return (
        partitioned.withColumns(
            {name: func(name).over(running_window) for name, func in agg_funcs.items()}
        )
        .join(preceding_totals, ["_group", "_range"])
        .withColumns(combined_cols)
        .select(*df.columns)
    )
