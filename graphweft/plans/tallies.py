"""In-memory counting and ranking within a Spark partition of bounded size."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def dense_ranks(column: pa.Array, *other_columns: pa.Array) -> np.ndarray:
    """Return each row's zero-based dense rank over the given columns, in ascending order with nulls first."""
    encoded = pc.dictionary_encode(column, null_encoding="encode")
    sort_indices = pc.array_sort_indices(encoded.dictionary, null_placement="at_start")
    ranks = np.argsort(sort_indices.to_numpy())[encoded.indices.to_numpy()]
    return (
        np.unique(
            ranks * len(ranks) + dense_ranks(*other_columns), return_inverse=True
        )[1]
        if other_columns
        else ranks
    )


def places(group_ids: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its group. `group_ids` must be sorted in ascending order."""
    group_sizes = np.bincount(group_ids)
    return np.arange(len(group_ids)) - (np.cumsum(group_sizes) - group_sizes)[group_ids]


def leading_partners(
    ids: Sequence[str], partner: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count how many of an id's lists contain each partner, as `_n_lists`, and yield its top `_needed` partners.

    The `partner` columns are parallel lists, as is the optional `_bonus`, which is added to a pair's score once.
    """
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    lists = pa.concat_batches(non_empty_batches)
    row_idx = pc.list_parent_indices(lists[partner[0]]).to_numpy()
    partners = [lists[name].flatten() for name in partner]
    group_ids = dense_ranks(*lists.select(ids).columns)[row_idx]
    _, first_idx, counts = np.unique(
        group_ids * len(row_idx) + dense_ranks(*partners),
        return_index=True,
        return_counts=True,
    )
    bonus = (
        lists["_bonus"].flatten().to_numpy()[first_idx]
        if "_bonus" in lists.column_names
        else np.zeros_like(counts)
    )

    # The sort is stable, so partners with the same score stay in ascending order.
    scores = counts + bonus
    sorted_idx = np.argsort(
        group_ids[first_idx] * (scores.max() + 1) - scores, kind="stable"
    )
    top_idx = sorted_idx[
        places(group_ids[first_idx]) < lists["_needed"].to_numpy()[row_idx[first_idx]]
    ]
    columns = [
        *lists.select([*ids, "_needed"]).take(row_idx[first_idx[top_idx]]).columns
    ]
    columns += [
        *(values.take(first_idx[top_idx]) for values in partners),
        counts[top_idx],
        bonus[top_idx],
    ]
    yield pa.record_batch(columns, [*ids, "_needed", *partner, "_n_lists", "_bonus"])
