"""Word tokenization for SQL and Arrow batches. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SPACE_BYTE = 0x20
_SLICE_BYTES = 1 << 20


def split_words(text_expr: str) -> str:
    """Return a SQL expression that splits `text_expr` into an array of words; null yields an empty array."""
    return (
        f"regexp_extract_all(coalesce({text_expr}, ''), r'[^{WHITESPACE_CHARS}]+', 0)"
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about a megabyte of `column`; larger rows are kept intact."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = find_run_starts((np.cumsum(sizes) - sizes) // _SLICE_BYTES)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


class WordArray:
    """The words of multiple texts, indexed consecutively and stored in one buffer with a space after each.

    Text `t` spans word indices `first[t]` to `first[t + 1]` (exclusive). Word `w` starts at byte offset
    `starts[w]` in `data`.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        text_offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
        raw_bytes = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
        is_whitespace = (raw_bytes == _SPACE_BYTE) | (
            (raw_bytes >= 0x09) & (raw_bytes <= 0x0D)
        )
        keep_mask = ~is_whitespace
        keep_mask[1:] |= ~is_whitespace[:-1]
        word_ends = np.flatnonzero(is_whitespace[keep_mask])
        self.data = raw_bytes[keep_mask]
        self.data[word_ends] = _SPACE_BYTE
        self.starts = np.concatenate([[0], word_ends + 1])
        self.first = np.searchsorted(
            np.flatnonzero(is_whitespace & keep_mask), text_offsets
        )
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words (with trailing space) and each word's index."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def phrases(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the words in each [start, stop) range, joined by single spaces. Ranges must be non-empty."""
        data = self.data.tobytes()
        return (
            data[start:end]
            for start, end in zip(
                self.starts[start_indices].tolist(),
                (self.starts[stop_indices] - 1).tolist(),
            )
        )

    def joined(self, word_mask: np.ndarray) -> list[bytes]:
        """Return, for each text, the words selected by `word_mask` joined by single spaces."""
        sizes = np.diff(self.starts)
        data = self.data[np.repeat(word_mask, sizes)].tobytes()
        text_offsets = counts_to_offsets(sizes * word_mask)[self.first].tolist()
        return [
            data[start : max(start, end - 1)]
            for start, end in zip(text_offsets, text_offsets[1:])
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values, so every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
