"""Frequent itemset mining over the components of items."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from graphweft.plans.frames import (
    aggregate,
    create_empty_table,
    get_shuffle_partitions,
    skew_join,
)
from graphweft.plans.scratch import materialize_measured

_ITEMSET_SCHEMA = "components ARRAY<STRING>, set_size INT, n_items BIGINT"


def frequent_component_sets(
    components: DataFrame, min_items: int = 2, min_share: float = 0.01
) -> DataFrame:
    """Mine frequent sets of two or more components from distinct (item, component) rows with FP-growth.

    A set is frequent if it occurs in at least `min_items` items and at least `min_share` of all items.
    """
    spark = components.sparkSession
    n_items = components.select("item").distinct().count()
    min_count = max(min_items, math.ceil(Fraction(str(min_share)) * n_items), 1)

    # Filter out infrequent components first to bound the basket size.
    frequent = aggregate(components, ["component"], "count(*) AS n").where(
        f"n >= {min_count}"
    )
    filtered = skew_join(components, frequent, ["component"], "left_semi")
    baskets, n_baskets = materialize_measured(
        aggregate(filtered, ["item"], "collect_list(component) AS items").where(
            "size(items) > 1"
        )
    )
    if n_baskets < min_count:
        return create_empty_table(spark, _ITEMSET_SCHEMA)

    # FPGrowth takes a fraction and rounds it up to a count, so subtract 0.5 to get exactly `min_count`.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=get_shuffle_partitions(spark),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where("size(items) > 1")
        .selectExpr(
            "sort_array(items) AS components",
            "size(items) AS set_size",
            "freq AS n_items",
        )
    )
