"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

1. Recompression assigns each window of words an anchor: a high-level symbol inside the window that
   all identical windows share. Consecutive windows with the same anchor form a span.
2. Spark counts the anchors. A span whose anchor occurs nowhere else has no duplicate windows, which
   rules out most of the corpus using one narrow row per span.
3. The remaining candidate spans are partitioned by anchor, and their windows are compared word by word.

Hashes are only used to generate candidates, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphweft.llm.recompression import compute_window_anchors
from graphweft.llm.rows import ROW_KEY, ROW_KEY_SCHEMA, row_key_exprs
from graphweft.llm.words import (
    WordArray,
    enumerate_groups,
    counts_to_offsets,
    find_run_starts,
    mix64,
    split_batches,
)
from graphweft.plans.frames import aggregate, skew_join, spread
from graphweft.plans.scratch import materialize, materialize_result

_RANGE_SCHEMA = f"{ROW_KEY_SCHEMA}, first BIGINT, n_windows BIGINT"
_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING, "
    "removed ARRAY<STRUCT<first: BIGINT, n_words: BIGINT>>"
)
_MAX_SPAN_WINDOWS = 4096
# Anchors with at least this many spans are salted across multiple tasks to limit skew.
_BUCKET_SIZE = 1000


def remove_duplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs at another position.

    All occurrences are removed, including those within one document, and windows are matched against the
    original input. Returns one (doc_id, n_words, n_removed, text, removed) per row: `text` is the remaining
    words joined by single spaces, and `removed` lists the removed spans by zero-based word offset and
    length. Nothing is removed from null, empty or short texts. Duplicate rows count as duplicates of each
    other. Each text is searched in full, regardless of length, and must fit in a single task's memory.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    texts = docs.selectExpr(
        *row_key_exprs(), "CAST(doc_id AS BIGINT) AS doc_id", "text"
    )
    candidates = materialize_result(
        docs.sparkSession, lambda: _find_candidate_spans(texts, window)
    )
    unique_windows = _find_unique_windows(texts.join(candidates, ROW_KEY), window)
    annotated = texts.join(candidates, ROW_KEY, "left").join(
        unique_windows, ROW_KEY, "left"
    )
    return annotated.mapInArrow(
        partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's spans that may contain duplicate windows, with their anchors' span counts."""
    schema = f"{_RANGE_SCHEMA}, anchor BIGINT, repeats_itself BOOLEAN"
    spans = materialize(texts.mapInArrow(partial(_find_anchor_spans, window), schema))
    anchor_counts = aggregate(
        spans, ["anchor"], "count(*) AS n_stretches", "bool_or(repeats_itself) AS loops"
    )
    repeated_anchors = anchor_counts.where("n_stretches > 1 OR loops").drop("loops")
    candidates = skew_join(spans.drop("repeats_itself"), repeated_anchors, ["anchor"])
    return aggregate(
        candidates,
        ROW_KEY,
        "collect_set(struct(first, n_windows, anchor, n_stretches)) AS suspects",
    )


def _find_unique_windows(candidate_docs: DataFrame, window: int) -> DataFrame:
    """Return each document's ranges of candidate windows that occur only once.

    A batch containing all spans of an anchor resolves their windows locally. Otherwise it emits a partial
    count per distinct window for a final aggregation, so an anchor's spans need not fit in a single task.
    """
    schema = f"{_RANGE_SCHEMA}, anchor BIGINT, n_stretches BIGINT, text BINARY"
    passages = candidate_docs.mapInArrow(
        partial(_extract_passages, window), schema
    ).withColumn(
        "salt",
        expr(f"pmod(xxhash64(row_hash, first), n_stretches DIV {_BUCKET_SIZE} + 1)"),
    )
    partial_counts = (
        spread(passages, "anchor", "salt")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_compare_windows, window),
            f"{_RANGE_SCHEMA}, n_seen BIGINT, text BINARY",
        )
        .withColumn(
            "decided", expr("if(text IS NULL, struct(row_id, row_hash, first), NULL)")
        )
    )
    location_aggs = [
        f"min({name}) AS {name}" for name in (*ROW_KEY, "first", "n_windows")
    ]
    unique = aggregate(
        partial_counts, ["text", "decided"], "sum(n_seen) AS n_seen", *location_aggs
    ).where("n_seen = 1")
    return aggregate(
        unique, ROW_KEY, "collect_list(struct(first, n_windows)) AS cleared"
    )


def _enumerate_windows(
    words: WordArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row index, position within its text, and offset into the flat word array."""
    row_idx, position = enumerate_groups(np.maximum(words.counts - window + 1, 0))
    return row_idx, position, words.first[row_idx] + position


def _rows(
    batch: pa.RecordBatch, row_idx: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({key: batch[key].take(row_idx) for key in ROW_KEY} | columns)


def _find_anchor_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = WordArray(batch["text"])
        row_idx, position, offsets = _enumerate_windows(words, window)
        if not len(offsets):
            continue
        vocab, word_ids = words.vocabulary()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(vocab_hashes, np.uint64, len(vocab))[word_ids]
        anchor = compute_window_anchors(word_hashes, window)[offsets]
        starts = find_run_starts(row_idx, anchor, position // _MAX_SPAN_WINDOWS)
        lengths = np.diff(starts, append=len(offsets))
        yield _rows(
            batch,
            row_idx[starts],
            first=position[starts],
            n_windows=lengths,
            anchor=anchor[starts],
            repeats_itself=_may_have_internal_duplicates(
                word_hashes, offsets, lengths, window
            ),
        )


def _may_have_internal_duplicates(
    word_hashes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Flag spans in which two windows have the same hash of their first, middle and last words."""
    signatures = mix64(
        word_hashes[offsets]
        + 3 * word_hashes[offsets + window // 2]
        + 5 * word_hashes[offsets + window - 1]
    )
    span_idx = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    sorted_keys = np.sort((span_idx << 32) | (signatures >> 32))
    flags = np.zeros(len(lengths), bool)
    flags[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32] = True
    return flags


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    items = lists.flatten()
    row_idx = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return row_idx, {
        field.name: items.field(field.name).to_numpy() for field in items.type
    }


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = WordArray(batch["text"])
        row_idx, spans = _flatten_struct_lists(batch["suspects"])
        starts = words.first[row_idx] + spans["first"]
        passages = words.phrases(starts, starts + spans["n_windows"] + window - 1)
        yield _rows(batch, row_idx, **spans, text=pa.array(passages, pa.binary()))


def _compare_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = WordArray(batch["text"])
        row_idx, position, offsets = _enumerate_windows(words, window)
        position += batch["first"].to_numpy()[row_idx]
        window_ids = _assign_window_ids(words, offsets, window)
        n_seen = np.bincount(window_ids)[window_ids]
        group_sizes = np.diff(
            find_run_starts(batch["anchor"].to_numpy()), append=len(batch)
        )
        is_resolved = (
            np.repeat(group_sizes, group_sizes) == batch["n_stretches"].to_numpy()
        )[row_idx]

        unique = np.flatnonzero(is_resolved & (n_seen == 1))
        starts = find_run_starts(row_idx[unique], unique - np.arange(len(unique)))
        yield _rows(
            batch,
            row_idx[unique[starts]],
            first=position[unique[starts]],
            n_windows=np.diff(starts, append=len(unique)),
            n_seen=np.ones_like(starts),
            text=pa.nulls(len(starts), pa.binary()),
        )
        unresolved = np.flatnonzero(~is_resolved)
        distinct_idx = unresolved[
            np.unique(window_ids[unresolved], return_index=True)[1]
        ]
        yield _rows(
            batch,
            row_idx[distinct_idx],
            first=position[distinct_idx],
            n_windows=np.ones_like(distinct_idx),
            n_seen=n_seen[distinct_idx],
            text=pa.array(
                words.phrases(offsets[distinct_idx], offsets[distinct_idx] + window),
                pa.binary(),
            ),
        )


def _assign_window_ids(
    words: WordArray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Dictionary-encode windows, so that two share an id if and only if all their words match."""
    word_ids = np.lib.stride_tricks.sliding_window_view(words.vocabulary()[1], window)[
        offsets
    ]
    binary_type = pa.binary(window * word_ids.itemsize)
    packed = pa.Array.from_buffers(
        binary_type, len(offsets), [None, pa.py_buffer(np.ascontiguousarray(word_ids))]
    )
    return packed.dictionary_encode().indices.to_numpy()


def _build_range_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any [start, stop) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _build_window_mask(words: WordArray, range_lists: pa.Array) -> np.ndarray:
    row_idx, ranges = _flatten_struct_lists(range_lists)
    starts = words.first[row_idx] + ranges["first"]
    return _build_range_mask(len(words), starts, starts + ranges["n_windows"])


def _remove_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = WordArray(batch["text"])
        is_candidate, is_unique = (
            _build_window_mask(words, batch[name]) for name in ("suspects", "cleared")
        )
        duplicate_starts = np.flatnonzero(is_candidate & ~is_unique)
        is_removed = _build_range_mask(
            len(words), duplicate_starts, duplicate_starts + window
        )

        removed = np.flatnonzero(is_removed)
        row_idx = np.repeat(np.arange(len(batch)), words.counts)[removed]
        starts = find_run_starts(row_idx, removed - np.arange(len(removed)))
        spans = pa.StructArray.from_arrays(
            [
                removed[starts] - words.first[row_idx[starts]],
                np.diff(starts, append=len(removed)),
            ],
            ["first", "n_words"],
        )
        span_offsets = counts_to_offsets(
            np.bincount(row_idx[starts], minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(row_idx, minlength=len(batch)),
                "text": pa.array(words.joined(~is_removed), pa.binary()).view(
                    pa.string()
                ),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
            }
        )
