"""An enhanced suffix array over integer symbols, with run detection via branching squares.

The branching square test follows Stoye and Gusfield, "Simple and flexible detection of
contiguous repeats using a suffix tree" (2002), applied to the LCP intervals of Abouelhoda, Kurtz and
Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004). Every step is vectorized;
no tree nodes are constructed.
"""

from collections.abc import Iterator

import numpy as np

from graphweft.llm.words import enumerate_groups, find_run_starts

_SUFFIXES_AT_ONCE = 1 << 20


class SuffixArray:
    """The sorted `suffixes` of a sequence whose first and last symbols are unique sentinels.

    `places` is the inverse suffix array (the rank of each suffix). `lcp[k]` is the length of the longest
    common prefix of the suffixes at ranks k - 1 and k, with 0 at both ends.
    """

    def __init__(self, symbols: np.ndarray):
        self.suffixes = np.arange(len(symbols))
        # Prefix doubling: level k assigns equal ranks to equal substrings of length 2^k.
        self._names: list[np.ndarray] = []
        ranks = np.zeros(len(symbols), np.int32)
        tied = self.suffixes.copy()
        keys = symbols
        while len(tied):
            order = np.argsort(keys)
            self.suffixes[tied] = self.suffixes[tied][order]
            group_starts = find_run_starts(keys[order])
            group_sizes = np.diff(group_starts, append=len(tied))
            ranks = ranks.copy()
            ranks[self.suffixes[tied]] = np.repeat(tied[group_starts], group_sizes)
            tied = tied[np.repeat(group_sizes > 1, group_sizes)]
            starts = self.suffixes[tied]
            keys = (
                ranks[starts].astype(np.int64) << 32
                | ranks[starts + (1 << len(self._names))]
            )
            self._names.append(ranks)
        self.places = self._names.pop()

        self.lcp = np.zeros(len(symbols) + 1, np.int32)
        first_symbols = symbols[self.suffixes]
        match_idx = np.flatnonzero(first_symbols[1:] == first_symbols[:-1]) + 1
        self.lcp[match_idx] = self._matching_after(
            self.suffixes[match_idx - 1], self.suffixes[match_idx]
        )

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and smallest period of every maximal repetition of at least two periods.

        A branching square can't be rotated right, so it ends a run, and its left rotations cover the
        rest of the run. Squares whose period is a multiple of the run's are merged into the same run.
        """
        starts, periods = map(np.concatenate, zip(*self._branching_squares()))
        stops = starts + 2 * periods
        starts = self._rotated_left(starts, periods)
        order = np.lexsort((periods, stops, starts))
        selected = order[find_run_starts(starts[order], stops[order])]
        selected = selected[np.lexsort((periods[selected], starts[selected]))]
        return starts[selected], (stops - starts)[selected], periods[selected]

    def _branching_squares(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starts and periods of squares whose halves are followed by different symbols.

        The halves lie in two children of an LCP interval whose depth equals the period. At least one is not
        the largest child, so only smaller children are scanned; each suffix is in O(log n) of those.
        """
        depth, low, high, first, stop, largest_first, largest_stop = (
            self._smaller_children()
        )
        chunk_starts = find_run_starts(np.cumsum(stop - first) // _SUFFIXES_AT_ONCE)
        for children in np.split(np.arange(len(first)), chunk_starts[1:]):
            group_idx, offset = enumerate_groups((stop - first)[children])
            child = children[group_idx]
            start = self.suffixes[first[child] + offset]
            period = depth[child]
            next_rank = self.places[start + period]
            prev_rank = self.places[np.maximum(start - period, 0)]
            is_first_half = _is_in_range(
                next_rank, low[child], high[child]
            ) & ~_is_in_range(next_rank, first[child], stop[child])
            is_second_half = _is_in_range(
                prev_rank, largest_first[child], largest_stop[child]
            )
            yield start[is_first_half], period[is_first_half]
            yield (start - period)[is_second_half], period[is_second_half]

    def _smaller_children(self) -> tuple[np.ndarray, ...]:
        """Return each non-largest child's parent depth, parent bounds, own bounds and largest sibling's bounds."""
        splits = np.flatnonzero(self.lcp)
        low, high = self._enclosing_intervals(splits)
        order = np.argsort(low << 32 | high, kind="stable")
        splits = splits[order]
        low = low[order]
        high = high[order]

        # A child starts at each split point and at the lower bound of each interval.
        interval_starts = find_run_starts(low, high)
        first = np.insert(splits, interval_starts, low[interval_starts])
        stop = np.insert(
            splits, np.append(interval_starts, len(splits))[1:], high[interval_starts]
        )
        interval = np.repeat(
            interval_starts, np.diff(interval_starts, append=len(splits)) + 1
        )
        first_children = find_run_starts(interval)
        child = np.arange(len(first))
        largest = (
            np.maximum.reduceat((stop - first) << 32 | child, first_children)
            & 0xFFFFFFFF
        )
        largest = np.repeat(largest, np.diff(first_children, append=len(first)))
        columns = (
            self.lcp[splits[interval]],
            low[interval],
            high[interval],
            first,
            stop,
            first[largest],
            stop[largest],
        )
        return tuple(column[child != largest].astype(np.int64) for column in columns)

    def _enclosing_intervals(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the previous and next smaller `lcp` values for each split point."""
        sparse_table = [self.lcp]
        while sparse_table[-1].any():
            width = 1 << (len(sparse_table) - 1)
            sparse_table.append(
                np.minimum(sparse_table[-1], np.roll(sparse_table[-1], -width))
            )
        low = splits.copy()
        high = splits + 1
        depth = self.lcp[splits]
        for level, range_min in reversed(list(enumerate(sparse_table[:-1]))):
            low -= (range_min[np.maximum(low - (1 << level), 0)] >= depth) << level
            high += (range_min[high] >= depth) << level
        return low - 1, high

    def _matching_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            length += (ranks[left + length] == ranks[right + length]) << level
        return length

    def _rotated_left(self, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """Return each square's start after rotating it as far left as possible, in steps of 2^k symbols."""
        for level, ranks in reversed(list(enumerate(self._names))):
            shifted = np.maximum(starts - (1 << level), 0)
            starts = np.where(
                ranks[shifted] == ranks[shifted + periods], shifted, starts
            )
        return starts


def _is_in_range(ranks: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return (first <= ranks) & (ranks < stop)
