"""Recompression: alternating rounds of run compression and pair compression over a symbol sequence.

See Jeż, "Recompression: a simple and powerful technique for word equations" (JACM 2016).

A symbol's name is a hash of its definition, and that hash determines whether it is the left or right
side of a pair in each round. Every task therefore builds part of the same global grammar without
shuffling a dictionary. Identical passages are parsed identically except near their boundaries. To
identify symbols unaffected by boundaries, each tracks its context: the word range that determines it.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from graphweft.llm.words import find_run_starts, mix64

# Sentinel context bound for a symbol that depends on words outside the input.
_UNKNOWN_CONTEXT = 1 << 29
# Anchor bit layout, high to low: symbol length, reach (windows containing its context), truncated hash.
_LENGTH_BITS, _REACH_BITS, _NAME_BITS = 5, 7, 52
# Number of windows parsed per chunk, which bounds memory usage on long texts.
_CHUNK_SIZE = 1 << 15


class Symbols(NamedTuple):
    """Symbols spanning words [`start`, `stop`) in any text that matches on the context [`low`, `high`)."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(values[indices] for values in self))


def recompress(word_hashes: np.ndarray, n_rounds: int) -> Iterator[Symbols]:
    """Yield the symbols created by each compression step over a non-empty array of 64-bit word hashes."""
    start = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, start, start + 1, start, start + 1)
    for round_idx in range(n_rounds):
        symbols, new_indices = _compress_runs(symbols, word_hashes)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(symbols, round_idx)
        yield symbols.take(new_indices)


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the window starting at each word: the best symbol whose context it contains.

    The anchor depends only on the window's words, so identical windows get identical anchors. Symbols
    are ranked by length, capped at a fifth of the window (long enough to be rare), then by shortest
    context, so that most neighbouring windows share the anchor. A window with no candidate gets anchor 0.
    """
    chunks = (
        word_hashes[start : start + _CHUNK_SIZE + window - 1]
        for start in range(0, len(word_hashes), _CHUNK_SIZE)
    )
    return np.concatenate(
        [_select_best_symbols(chunk, window)[:_CHUNK_SIZE] for chunk in chunks]
    )


def _select_best_symbols(word_hashes: np.ndarray, window: int) -> np.ndarray:
    target_length = min(max(window // 5, 2), (1 << _LENGTH_BITS) - 1)
    n_rounds = math.ceil(math.log(target_length, 4 / 3)) + 2
    # Row k holds the best anchor for the 2**k windows from each position; left-padded by `window` columns.
    sparse_table = np.zeros((window.bit_length(), window + len(word_hashes)), np.uint64)
    for symbols in recompress(word_hashes, n_rounds):
        name, start, stop, low, high = symbols.take(
            np.flatnonzero(symbols.high - symbols.low <= window)
        )
        reach = window + 1 - (high - low)
        priority = (
            np.minimum(stop - start, target_length) << _REACH_BITS
        ) | np.minimum(reach, (1 << _REACH_BITS) - 1)
        anchor = (priority.astype(np.uint64) << _NAME_BITS) | (
            name >> (64 - _NAME_BITS)
        )
        level = np.log2(reach).astype(np.int64)
        flat_idx = level * sparse_table.shape[1] + high
        np.maximum.at(sparse_table.reshape(-1), flat_idx, anchor)
        np.maximum.at(sparse_table.reshape(-1), flat_idx + reach - (1 << level), anchor)
    for level in range(len(sparse_table) - 1, 0, -1):
        parent_row = sparse_table[level]
        child_row = sparse_table[level - 1]
        half = 1 << (level - 1)
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return sparse_table[0, window:].view(np.int64)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each maximal run of a repeated symbol; return the sequence and the new symbols' indices."""
    name, start, stop, low, high = symbols
    first_words = word_hashes[start]
    last_words = word_hashes[stop - 1]
    same_first = first_words[:-1] == first_words[1:]
    same_last = last_words[:-1] == last_words[1:]
    # One extra word of context usually proves that a neighbour differs; otherwise include its whole context.
    extended = Symbols(
        name, start, stop, np.minimum(low, start - 1), np.maximum(high, stop + 1)
    )
    _extend_contexts(extended, symbols, np.flatnonzero(same_first), step=1)
    _extend_contexts(extended, symbols, np.flatnonzero(same_last) + 1, step=-1)
    continues_run = same_first & same_last & (name[:-1] == name[1:])
    if not continues_run.any():
        return extended, np.empty(0, np.int64)

    run_starts = find_run_starts(np.concatenate([[0], np.cumsum(~continues_run)]))
    run_lengths = np.diff(run_starts, append=len(name))
    new_indices = np.flatnonzero(run_lengths > 1)
    names = name[run_starts]
    names[new_indices] = mix64(
        mix64(names[new_indices]) ^ run_lengths[new_indices].astype(np.uint64)
    )
    context = np.minimum.reduceat(extended.low, run_starts), np.maximum.reduceat(
        extended.high, run_starts
    )
    return (
        Symbols(names, start[run_starts], stop[run_starts + run_lengths - 1], *context),
        new_indices,
    )


def _compress_pairs(symbols: Symbols, round_idx: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent (left, right) pair; return the sequence and the new symbols' indices."""
    is_left = (symbols.name >> round_idx & 1).astype(bool)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    merged = Symbols(*(values.copy() for values in symbols))
    _extend_contexts(merged, symbols, np.flatnonzero(is_left[:-1]), step=1)
    _extend_contexts(
        merged, symbols, np.flatnonzero(~is_left[:-1] & ~is_left[1:]) + 1, step=-1
    )
    if is_left[-1]:
        merged.high[-1] = _UNKNOWN_CONTEXT
    if not is_left[0]:
        merged.low[0] = -_UNKNOWN_CONTEXT
    merged.name[pair_starts] = mix64(
        mix64(symbols.name[pair_starts]) + symbols.name[pair_starts + 1]
    )
    merged.stop[pair_starts] = symbols.stop[pair_starts + 1]
    keep_mask = np.ones(len(is_left), bool)
    keep_mask[pair_starts + 1] = False
    return merged.take(np.flatnonzero(keep_mask)), pair_starts - np.arange(
        len(pair_starts)
    )


def _extend_contexts(
    target: Symbols, symbols: Symbols, indices: np.ndarray, step: int
) -> None:
    """Extend `target`'s contexts at `indices` in place to include those of the neighbours at offset `step`."""
    neighbours = indices + step
    target.low[indices] = np.minimum(target.low[indices], symbols.low[neighbours])
    target.high[indices] = np.maximum(target.high[indices], symbols.high[neighbours])
