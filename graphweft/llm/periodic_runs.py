"""Detect and collapse periodic runs, where a document repeats the same word sequence consecutively.

The job is map-only. Each task builds one suffix array per batch of about a megabyte of documents.
The worst-case time for n words is O(n log^2 n), regardless of period length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphweft.llm.suffix_array import SuffixArray
from graphweft.llm.words import WordArray, split_batches

_RUN_FIELDS = ["start", "length", "period"]
_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_dropped BIGINT, "
    "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, text BINARY"
)


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_periods: int = 4
) -> DataFrame:
    """Collapse periodic runs and return (doc_id, n_words, n_dropped, runs, text) for every row.

    A run is a maximal span of words with smallest `period` q and a length of at least `min_words`
    and at least `min_periods` times q. `runs` is sorted by zero-based `start`, then by period.
    Runs may overlap or be nested. A word is dropped if it falls after the first period of any run,
    and `text` is the remaining words joined by single spaces.

    A null or blank text has no words and no runs. Rows are processed independently, so null ids and
    duplicate rows need no special handling. Other columns are ignored, and empty input gives empty output.
    Texts are never truncated, so each must fit in a task's memory at about 300 bytes per word.
    """
    if min_periods < 2:
        raise ValueError("A run has at least two periods.")
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS BINARY) AS text"
    )
    collapsed = texts.mapInArrow(
        partial(_collapse_batches, min_words, min_periods), _SCHEMA
    )
    return collapsed.withColumn("text", collapsed.text.cast("string"))


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize each `collapse_runs` row with its run count, longest run, and digests of its runs and text.

    Ties for the longest run are broken by earliest start, then shortest period. If there are no
    runs, start, length, period and exponent_milli are null.
    """
    longest_run = "array_min(transform(runs, run -> struct(-run.length AS brevity, run))).run AS longest"
    serialized_runs = r"concat_ws('', transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')))"
    return collapsed.selectExpr("*", longest_run).selectExpr(
        "doc_id",
        "BIGINT(size(runs)) AS n_runs",
        *(f"longest.{name} AS {name}" for name in _RUN_FIELDS),
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2({serialized_runs}, 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
        "n_dropped",
    )


def _collapse_batches(
    min_words: int, min_periods: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = WordArray(batch["text"])
        starts, lengths, periods = _find_periodic_runs(words)
        long_enough = lengths >= np.maximum(min_words, min_periods * periods)
        starts, lengths, periods = (
            starts[long_enough],
            lengths[long_enough],
            periods[long_enough],
        )

        drop_starts, drop_ends = (
            np.bincount(starts + offset, minlength=len(words) + 1)
            for offset in (periods, lengths)
        )
        keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
        run_offsets = np.searchsorted(starts, words.first)
        local_starts = starts - np.repeat(words.first[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays([local_starts, lengths, periods], _RUN_FIELDS)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_dropped": np.diff(
                    np.searchsorted(np.flatnonzero(~keep_mask), words.first)
                ),
                "runs": pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
                "text": pa.array(words.joined(keep_mask), pa.binary()),
            }
        )


def _find_periodic_runs(words: WordArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (starts, lengths, periods) of the runs in all texts, using batch-wide word offsets.

    Each symbol encodes a (text, word) pair, so matches never cross text boundaries.
    """
    vocabulary, word_ids = words.vocabulary()
    symbols = (
        np.repeat(np.arange(len(words.counts)), words.counts) * len(vocabulary)
        + word_ids
    )
    starts, lengths, periods = SuffixArray(np.concatenate([[-1], symbols, [-2]])).runs()
    return starts - 1, lengths, periods
