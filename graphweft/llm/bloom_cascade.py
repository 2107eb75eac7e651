"""A cascade of Bloom filters: exact membership tests for every key of a known universe.

The first filter holds the member keys. The second holds the first filter's false positives from the
universe, the third the member keys that pass the second, and so on until no false positives remain.
See Larisch et al., "CRLite: a scalable system for pushing all TLS revocations to all browsers" (2017).
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from graphweft.llm.words import counts_to_offsets
from graphweft.plans.frames import aggregate
from graphweft.plans.scratch import materialize_measured, temporary_tables


class CascadeTooLargeError(Exception):
    """Raised when the filters would exceed their per-task memory limit."""


class BloomFilter:
    """One level of a cascade; its `seed` makes its false positives independent of earlier levels."""

    def __init__(self, n_keys: int, bits_per_key: int, seed: int):
        self.n_words = math.ceil(n_keys * bits_per_key / 64)
        self.n_hashes = max(1, round(bits_per_key * math.log(2)))
        self.seed = seed
        self.words = np.zeros(0, np.int64)

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        word_indices, bit_masks = self._places(keys)
        return (self.words[word_indices] & bit_masks).all(axis=1)

    def _places(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(
            [xxhash.xxh3_128_digest(key, self.seed) for key in key_bytes]
        )
        hash_pairs = np.frombuffer(digests, "<u8").reshape(-1, 2)
        hashes = hash_pairs[:, :1] + (hash_pairs[:, 1:] | 1) * np.arange(
            self.n_hashes, dtype=np.uint64
        )
        bit_positions = (hashes % (self.n_words * 64)).astype(np.int64)
        return bit_positions >> 6, 1 << (bit_positions & 63)

    def bit_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield (word, bits) rows with the word indices and bit masks to set for each batch of keys."""
        for batch in batches:
            word_indices, bit_masks = self._places(batch["key"])
            yield pa.record_batch(
                {"word": word_indices.ravel(), "bits": bit_masks.ravel()}
            )


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    bits_per_key: int = 12,
    max_bytes: int = 64 << 20,
) -> list[BloomFilter]:
    """Build the levels that distinguish the `key` values of `members` from all others in `universe`.

    Keys must not be null. The universe is scanned once, and only keys that pass the first filter are
    shuffled. Raises `CascadeTooLargeError` before the levels would exceed `max_bytes`.
    """
    levels: list[BloomFilter] = []
    with temporary_tables(members.sparkSession):
        included, n_included = materialize_measured(members.select("key").distinct())
        excluded = universe.select("key")
        while n_included:
            level = BloomFilter(n_included, bits_per_key, seed=len(levels))
            if (
                8 * sum(bloom_filter.n_words for bloom_filter in (*levels, level))
                > max_bytes
            ):
                raise CascadeTooLargeError(
                    f"Level {len(levels)} has to hold {n_included} keys."
                )
            _populate_filter(level, included)
            false_positives = excluded.mapInArrow(
                partial(_filter_key_batches, level), "key STRING"
            )
            if not levels:
                false_positives = false_positives.distinct().join(
                    included, "key", "left_anti"
                )
            levels.append(level)
            excluded, (included, n_included) = included, materialize_measured(
                false_positives
            )
    return levels


def cascade_contains(levels: Sequence[BloomFilter], keys: Column) -> Column:
    """Return a membership flag for each key in an array column; keys must be from the cascade's universe."""

    def look_up(key_lists: pa.Array) -> pa.Array:
        encoded = key_lists.flatten().dictionary_encode()
        candidates = np.arange(len(encoded.dictionary))
        is_member = np.zeros(len(candidates), bool)
        for level in levels:
            candidates = candidates[level.passes(encoded.dictionary.take(candidates))]
            is_member[candidates] ^= True
        offsets = counts_to_offsets(pc.list_value_length(key_lists).to_numpy()).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, is_member[encoded.indices.to_numpy()])

    return arrow_udf(look_up, "ARRAY<BOOLEAN>")(keys)


def _populate_filter(level: BloomFilter, keys: DataFrame) -> None:
    """Set the bits for all keys. Bits are aggregated in Spark, so at most `n_words` rows reach the driver."""
    bits = keys.mapInArrow(level.bit_rows, "word BIGINT, bits BIGINT")
    merged = aggregate(bits, ["word"], "bit_or(bits) AS bits").toArrow()
    level.words = np.zeros(level.n_words, np.int64)
    level.words[merged["word"].to_numpy()] = merged["bits"].to_numpy()


def _filter_key_batches(
    level: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].unique()
        yield pa.record_batch({"key": keys.filter(level.passes(keys))})
