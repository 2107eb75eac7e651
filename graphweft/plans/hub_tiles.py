"""Bitset encoding of hub sets and in-memory scoring of tiles.

A *strip* packs a few thousand sets into one row. Hub ids map to bits in 64-bit `words`, and a strip
stores only the words its sets use. A *tile* is the cross product of a left and a right strip. Set
intersection sizes take an AND and a popcount per word, and only each tile's small result is shuffled.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
# Batch size small enough that scoring against a full strip stays in the CPU cache.
_ROWS_AT_ONCE = 8
# Above this ratio of candidates to top-k slots, partial selection is cheaper than a full sort.
_DENSITY_THRESHOLD = 8


def strip_schema(passthrough_columns: Sequence[str]) -> str:
    """Return the DDL schema of the `pack_strip` output."""
    array_fields = ", ".join(
        f"{name} ARRAY<BIGINT>"
        for name in ("words", "masks", "bits", *passthrough_columns)
    )
    return f"strip BIGINT, most_hubs BIGINT, {array_fields}"


def pack_strip(
    order: Sequence[str], passthrough_columns: Sequence[str], sets: pa.Table
) -> pa.Table:
    """Pack sets of `hubs` into a strip identified by its minimum `set_no`; `masks` holds their union."""
    sets = sets.sort_by([(name, "ascending") for name in order])
    sizes = pc.list_value_length(sets["hubs"]).to_numpy()
    word_ids, bit_offsets = np.divmod(
        pc.list_flatten(sets["hubs"]).to_numpy().astype(np.int64), _WORD_BITS
    )
    words, word_indices = np.unique(word_ids, return_inverse=True)
    bits = np.zeros((len(words), len(sets)), np.int64)
    np.bitwise_or.at(
        bits, (word_indices, np.repeat(np.arange(len(sets)), sizes)), 1 << bit_offsets
    )
    arrays = {
        "words": words,
        "masks": np.bitwise_or.reduce(bits, axis=1),
        "bits": bits.ravel(),
    }
    arrays |= {
        name: sets[name].to_numpy().astype(np.int64) for name in passthrough_columns
    }
    metadata = {
        "strip": [pc.min(sets["set_no"]).as_py()],
        "most_hubs": [int(sizes.max())],
    }
    return pa.table(metadata | {name: [values] for name, values in arrays.items()})


def best_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
    """For each left set, return the top `needed` right sets that share at least `bar` hubs with it.

    Ties go to the earlier right set. Left sets whose score upper bound is below `bar` are skipped.
    """
    left_bits, right_bits = _align_common_words(left, right)
    min_scores = _column_to_numpy(left, "bar")
    limits = _column_to_numpy(left, "needed")
    most_hubs = right["most_hubs"][0].as_py()
    upper_bounds = np.bitwise_count(
        left_bits & np.bitwise_or.reduce(right_bits, axis=1, keepdims=True)
    ).sum(axis=0)
    n_right_sets = right_bits.shape[1]
    candidate_batches = [np.zeros((3, 0), np.int64)]
    for batch_indices, shared_counts in _iter_shared_hub_counts(
        left_bits,
        right_bits,
        np.minimum(upper_bounds, most_hubs) >= min_scores,
        most_hubs,
    ):
        is_candidate = shared_counts >= min_scores[batch_indices, None].astype(
            shared_counts.dtype
        )
        k = min(int(limits[batch_indices].max()), n_right_sets)
        if np.count_nonzero(is_candidate) > _DENSITY_THRESHOLD * k * len(batch_indices):
            sort_keys = shared_counts.astype(np.int64) * n_right_sets - np.arange(
                n_right_sets
            )
            is_candidate &= sort_keys >= np.partition(sort_keys, -k, axis=1)[:, [-k]]
        row, column = np.divmod(np.flatnonzero(is_candidate), n_right_sets)
        candidate_batches.append(
            np.stack([batch_indices[row], column, shared_counts[row, column]])
        )

    row, column, score = np.concatenate(candidate_batches, axis=1)
    top_indices = np.lexsort((column, -score, row))[
        np.arange(len(row)) - np.searchsorted(row, row) < limits[row]
    ]
    pair_ids = {
        "set_no": _column_to_numpy(left, "set_no")[row[top_indices]],
        "other_no": _column_to_numpy(right, "set_no")[column[top_indices]],
    }
    return pa.table(
        pair_ids | {"score": score[top_indices], "needed": limits[row[top_indices]]}
    )


def count_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
    """For each left set, sum `n_partners` over the right sets it intersects; `other_no` is their strip id.

    Pairwise scoring is skipped for left sets that contain a hub common to all right sets or intersect none.
    """
    left_bits, right_bits = _align_common_words(left, right)
    intersects_any, has_common_hub = (
        (left_bits & bitwise_op.reduce(right_bits, axis=1, keepdims=True)).any(axis=0)
        for bitwise_op in (np.bitwise_or, np.bitwise_and)
    )
    weights = _column_to_numpy(right, "n_partners")
    totals = has_common_hub * weights.sum()
    for batch_indices, shared_counts in _iter_shared_hub_counts(
        left_bits,
        right_bits,
        intersects_any & ~has_common_hub,
        right["most_hubs"][0].as_py(),
    ):
        totals[batch_indices] = (shared_counts > 0) @ weights
    matched_indices = np.flatnonzero(totals)
    right_strip_ids = np.full(
        len(matched_indices), _column_to_numpy(right, "set_no").min()
    )
    return pa.table(
        {
            "set_no": _column_to_numpy(left, "set_no")[matched_indices],
            "other_no": right_strip_ids,
            "n_partners": totals[matched_indices],
        }
    )


def _iter_shared_hub_counts(
    left_bits: np.ndarray, right_bits: np.ndarray, left_mask: np.ndarray, most_hubs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the set indices selected by `left_mask`, with their shared hub counts per right set."""
    selected_indices = np.flatnonzero(left_mask)
    for start in range(0, len(selected_indices), _ROWS_AT_ONCE):
        batch_indices = selected_indices[start : start + _ROWS_AT_ONCE]
        batch_bits = left_bits[:, batch_indices]
        shared_counts = np.zeros(
            (len(batch_indices), right_bits.shape[1]), np.min_scalar_type(most_hubs)
        )
        for word_index in np.flatnonzero(batch_bits.any(axis=1)):
            shared_counts += np.bitwise_count(
                batch_bits[word_index, :, None] & right_bits[word_index]
            )
        yield batch_indices, shared_counts


def _align_common_words(left: pa.Table, right: pa.Table) -> list[np.ndarray]:
    """Return each strip's bits for the words both strips use, with one row per word and one column per set."""
    _, *indices_per_strip = np.intersect1d(
        _column_to_numpy(left, "words"),
        _column_to_numpy(right, "words"),
        return_indices=True,
    )
    return [
        _column_to_numpy(strip, "bits")
        .view(np.uint64)
        .reshape(len(_column_to_numpy(strip, "words")), -1)[word_indices]
        for strip, word_indices in zip((left, right), indices_per_strip)
    ]


def _column_to_numpy(strip: pa.Table, name: str) -> np.ndarray:
    return strip[name][0].values.to_numpy()
