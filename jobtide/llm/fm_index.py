"""An FM-index over one shard, with backward search vectorised across many text segments.

The Burrows-Wheeler transform and the suffix array are stored only as bit-packed wavelet trees.
Matching statistics follow Ohlebusch, Gog and Kuegel, "Computing matching statistics and
maximal exact matches on compressed full-text indexes", SPIRE 2010.
"""

import numpy as np

from jobtide.llm.arrays import lengths_to_offsets

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence of small integers in wavelet matrix layout, with one bit vector per bit position."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            words = np.packbits(
                np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self.levels.append(
                (shift, words, ones_before, len(bits) - int(ones_before[-1]))
            )
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def descend(
        self, bounds: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each range ``bounds[:, i]`` to the leaf for ``values[i]``.

        Return the bounds at that leaf and the number of values in the range below ``values[i]``.
        """
        num_smaller = np.zeros(len(values), np.int64)
        for shift, words, ones_before, total_zeros in self.levels:
            word_idx = bounds >> 6
            rank1 = ones_before.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & _LOW_BITS.take(bounds & 63)
            )
            rank0 = bounds - rank1
            go_right = values >> shift & 1
            num_smaller += go_right * (rank0[1] - rank0[0])
            bounds = rank0 + go_right * (rank1 + total_zeros - rank0)
        return bounds, num_smaller


class FMIndex:
    """An FM-index for patterns of up to ``depth`` symbols. Symbols start at 1, and 0 ends each part of the text."""

    def __init__(self, text: np.ndarray, depth: int):
        suffix_array, self.shared = _sort_suffixes(text, depth)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1].astype(np.int32))
        self.positions = WaveletTree(suffix_array.astype(np.int32))
        symbol_offsets = lengths_to_offsets(np.bincount(text))[:-1]
        alphabet = np.arange(len(symbol_offsets))
        leaf_bounds, _ = self.transform.descend(
            np.zeros((2, len(alphabet)), np.int64), alphabet
        )
        self.leaf_to_row = symbol_offsets - leaf_bounds[0]
        self.enclosing = np.stack(
            [
                _previous_smaller_indices(self.shared),
                self.size - _previous_smaller_indices(self.shared[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run backward search over the segments ``text[start:end]`` of the indexed text.

        Return, for each position, the length of the longest substring that starts there, lies within
        a segment, and also starts earlier in the text.
        """
        lengths = np.zeros(len(text), np.int64)
        pos = ends - 1
        match_len = np.zeros(len(ends), np.int64)
        intervals = np.stack([match_len, match_len + self.size])
        while len(pos):
            extended = self._prepend(intervals, text[pos])
            hits = np.flatnonzero(extended[1] - extended[0] > 1)
            hits = hits[
                self.positions.descend(extended.take(hits, 1), pos[hits])[1] > 0
            ]
            advance = match_len == 0
            extended_len = match_len[hits] + 1
            intervals, match_len = self._shorten(intervals)
            intervals[:, hits], match_len[hits], advance[hits] = (
                extended[:, hits],
                extended_len,
                True,
            )
            np.maximum.at(lengths, pos[hits], extended_len)
            pos = pos - advance
            active = np.flatnonzero(pos >= starts)
            pos = pos[active]
            starts = starts[active]
            match_len = match_len[active]
            intervals = intervals.take(active, 1)
        return lengths

    def _prepend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each pattern's suffix array interval after prepending a symbol (one backward search step)."""
        return self.transform.descend(intervals, symbols)[0] + self.leaf_to_row[symbols]

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each pattern's longest prefix that occurs more often than the pattern."""
        start_lcp, end_lcp = self.shared.take(intervals)
        boundary = np.where(start_lcp >= end_lcp, intervals[0], intervals[1])
        return self.enclosing.take(boundary, 1).astype(np.int64), self.shared.take(
            boundary
        ).astype(np.int64)


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by at least their first ``depth`` symbols, using prefix doubling.

    Return the suffix array and the longest common prefix (LCP) array.
    """
    size = len(text)
    num_levels = (depth - 1).bit_length()
    padding = np.full(2 << num_levels, -1, np.int32)
    ranks = [np.append(text.astype(np.int32), padding)]
    order = np.argsort(text)
    for level in range(num_levels):
        keys = (ranks[-1][:size].astype(np.int64) << 32) + ranks[-1][1 << level :][
            :size
        ]
        order = np.argsort(keys)
        ranks.append(ranks[-1].copy())
        ranks[-1][order] = lengths_to_offsets(np.diff(keys[order]) != 0)

    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank.take(order[1:] + lcp) == rank.take(order[:-1] + lcp)) * (
            1 << level
        )
    return order, np.pad(lcp, 1).astype(np.min_scalar_type((2 << num_levels) - 1))


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if none. The first value must be 0."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(
        pending := pending[values.take(previous.take(pending)) >= values.take(pending)]
    ):
        previous[pending] = previous.take(previous.take(pending))
    return previous
