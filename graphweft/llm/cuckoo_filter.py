"""Cuckoo filters over 64-bit hashes: approximate set membership with deletion and no false negatives.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom" (CoNEXT
2014). A hash's top 16 bits select its shard, the next 16 are its fingerprint, and the rest select its
primary bucket. The false positive rate is at most about 1 in 9,000.
"""

from collections.abc import Mapping

import numpy as np

from graphweft.llm.words import counts_to_offsets, mix64

SHARD_SHIFT = 48
_SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.9
_MAX_KICKS = 500


class CuckooFilter:
    """A cuckoo filter with four fingerprints per bucket, where 0 marks an empty slot.

    Fingerprints that cannot be placed overflow into the `stash`, so no insertion is ever lost.
    """

    def __init__(self, buckets: np.ndarray, stash: np.ndarray):
        self.buckets, self.stash = buckets, stash

    @classmethod
    def with_room_for(cls, n_hashes: int) -> "CuckooFilter":
        n_buckets = (
            1 << int(n_hashes / (_SLOTS_PER_BUCKET * _MAX_LOAD_FACTOR)).bit_length()
        )
        return cls(
            np.zeros((n_buckets, _SLOTS_PER_BUCKET), np.uint16), np.zeros(0, np.int64)
        )

    @classmethod
    def from_bytes(cls, buckets: bytes, stash: bytes) -> "CuckooFilter":
        return cls(
            np.frombuffer(buckets, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy(),
            np.frombuffer(stash, "<i8"),
        )

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.buckets.astype("<u2").tobytes(), self.stash.astype("<i8").tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self.buckets) + len(self.stash)

    @property
    def room(self) -> int:
        """The remaining capacity under the maximum load factor, beyond which insertions start to overflow."""
        return int(self.buckets.size * _MAX_LOAD_FACTOR) - len(self)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes; a hash that is inserted twice must be deleted twice.

        In each pass, one pending fingerprint per bucket takes an empty slot or evicts another fingerprint.
        All unplaced and evicted fingerprints then move to their alternate bucket.
        """
        mask = len(self.buckets) - 1
        rng = np.random.default_rng(0)
        fingerprints, bucket, _ = _compute_fingerprints_and_buckets(hashes, mask)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            target_buckets, first_indices = np.unique(bucket, return_index=True)
            is_empty = self.buckets[target_buckets] == 0
            slot = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets)),
            )
            self.buckets[target_buckets, slot], fingerprints[first_indices] = (
                fingerprints[first_indices],
                self.buckets[target_buckets, slot],
            )
            fingerprints, bucket = (
                fingerprints[fingerprints != 0],
                _get_alternate_bucket(fingerprints, bucket, mask)[fingerprints != 0],
            )
        self.stash = np.append(
            self.stash,
            _encode_stash_entries(
                fingerprints, bucket, _get_alternate_bucket(fingerprints, bucket, mask)
            ),
        )

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one fingerprint for each of the hashes, all of which must have been inserted."""
        fingerprints, *buckets = _compute_fingerprints_and_buckets(
            hashes, len(self.buckets) - 1
        )
        is_pending = np.ones(len(fingerprints), bool)
        for bucket in buckets:
            for slot in range(_SLOTS_PER_BUCKET):
                matches = np.flatnonzero(
                    is_pending & (self.buckets[bucket, slot] == fingerprints)
                )
                target_buckets, first_indices = np.unique(
                    bucket[matches], return_index=True
                )
                self.buckets[target_buckets, slot] = 0
                is_pending[matches[first_indices]] = False
        stash = self.stash.tolist()
        for entry in _encode_stash_entries(fingerprints, *buckets)[is_pending].tolist():
            stash.remove(entry)
        self.stash = np.array(stash, np.int64)


class ShardedCuckooFilter:
    """Per-shard filters concatenated into one array for vectorized lookups across shards."""

    def __init__(self, filters: Mapping[int, CuckooFilter], n_shards: int):
        shards = list(filters)
        sizes = np.array(
            [len(shard_filter.buckets) for shard_filter in filters.values()], np.int64
        )
        # Shards without a filter all map to bucket 0, which stays empty.
        self._buckets = np.concatenate(
            [
                np.zeros((1, _SLOTS_PER_BUCKET), np.uint16),
                *(shard_filter.buckets for shard_filter in filters.values()),
            ]
        )
        self._stash = np.concatenate(
            [
                np.zeros(0, np.int64),
                *(shard_filter.stash for shard_filter in filters.values()),
            ]
        )
        self._offsets, self._masks = np.zeros((2, n_shards), np.int64)
        self._offsets[shards], self._masks[shards] = (
            1 + counts_to_offsets(sizes)[:-1],
            sizes - 1,
        )

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        shard = (hashes >> SHARD_SHIFT & 0xFFFF) % len(self._masks)
        fingerprints, *buckets = _compute_fingerprints_and_buckets(
            hashes, self._masks[shard]
        )
        found = np.isin(_encode_stash_entries(fingerprints, *buckets), self._stash)
        for bucket in buckets:
            found |= (
                self._buckets[self._offsets[shard] + bucket] == fingerprints[:, None]
            ).any(axis=1)
        return found


def _compute_fingerprints_and_buckets(
    hashes: np.ndarray, mask: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprint, primary bucket and alternate bucket of each signed 64-bit hash."""
    fingerprints = np.maximum(hashes >> 32 & 0xFFFF, 1).astype(np.uint16)
    return (
        fingerprints,
        hashes & mask,
        _get_alternate_bucket(fingerprints, hashes & mask, mask),
    )


def _get_alternate_bucket(
    fingerprints: np.ndarray, bucket: np.ndarray, mask: int | np.ndarray
) -> np.ndarray:
    return (bucket ^ mix64(fingerprints.astype(np.uint64)).view(np.int64)) & mask


def _encode_stash_entries(
    fingerprints: np.ndarray, bucket: np.ndarray, alternate_bucket: np.ndarray
) -> np.ndarray:
    return np.minimum(bucket, alternate_bucket) << 16 | fingerprints
