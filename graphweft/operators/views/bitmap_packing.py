"""Executor-side aggregation of bucketed views into daily counts and bitmaps."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from graphweft.plans.tallies import dense_ranks, places

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_buckets(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate views sorted by the bucket `keys` into one row per bucket, buffering only one bucket between batches."""
    pending = []
    for batch in filter(len, batches):
        bucket_ids = dense_ranks(*batch.select(keys).columns)
        last_bucket_start = int(np.argmax(bucket_ids == bucket_ids[-1]))
        if last_bucket_start or (
            pending and not pending[0].select(keys)[:1].equals(batch.select(keys)[:1])
        ):
            yield _pack_daily_bitmaps(
                keys, pa.concat_batches([*pending, batch[:last_bucket_start]])
            )
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield _pack_daily_bitmaps(keys, pa.concat_batches(pending))


def _pack_daily_bitmaps(keys: Sequence[str], views: pa.RecordBatch) -> pa.RecordBatch:
    bucket_ids = dense_ranks(*views.select(keys).columns)
    viewer_ids, day_ids = (
        dense_ranks(pa.array(bucket_ids), views[name])
        for name in ("user_id", "view_date")
    )
    _, visit_idx = np.unique(viewer_ids * len(views) + day_ids, return_index=True)
    bucket_ids, viewer_ids, day_ids = (
        bucket_ids[visit_idx],
        viewer_ids[visit_idx],
        day_ids[visit_idx],
    )
    _, first_visit_idx, n_visits = np.unique(
        viewer_ids, return_index=True, return_counts=True
    )
    _, day_idx, n_viewers = np.unique(day_ids, return_index=True, return_counts=True)

    bit_positions = np.empty_like(n_visits)
    bit_positions[np.lexsort((-n_visits, bucket_ids[first_visit_idx]))] = places(
        bucket_ids[first_visit_idx]
    )
    is_returning = n_visits[viewer_ids] > 1
    n_first, n_once = (
        np.bincount(day_ids[selector], minlength=len(day_idx))
        for selector in (first_visit_idx, ~is_returning)
    )
    bitmaps = _build_bitmaps(
        day_ids[is_returning], bit_positions[viewer_ids[is_returning]], len(day_idx)
    )
    counts = pa.StructArray.from_arrays(
        [n_viewers, n_first, n_once, bitmaps],
        ["n_viewers", "n_first", "n_once", "bitmap"],
    )

    offsets = _offsets(np.bincount(bucket_ids[day_idx]))
    daily = pa.MapArray.from_arrays(
        offsets, views["view_date"].take(visit_idx[day_idx]), counts
    )
    return (
        views.select(keys)
        .take(visit_idx[day_idx[offsets[:-1]]])
        .append_column("daily", daily)
    )


def _build_bitmaps(
    day_ids: np.ndarray, bit_positions: np.ndarray, n_days: int
) -> pa.ListArray:
    """Build one bitmap per day, at least one 64-bit word long, with that day's `bit_positions` set."""
    n_words = np.ones(n_days, np.int64)
    np.maximum.at(n_words, day_ids, bit_positions // 64 + 1)
    offsets = _offsets(n_words)
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_or.at(
        words, offsets[day_ids] + bit_positions // 64, 1 << bit_positions % 64
    )
    return pa.ListArray.from_arrays(offsets, words)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)
