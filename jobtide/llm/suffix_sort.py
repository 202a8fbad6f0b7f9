"""Blockwise suffix array construction, using a difference cover to break ties on long common prefixes.

For any two positions, some shift smaller than ``PERIOD`` maps both into the difference cover sample.
Once the sampled suffixes are ranked, two suffixes that share their first ``PERIOD`` bytes can be
ordered with a single rank comparison, regardless of their common prefix length. See Kaerkkaeinen,
"Fast BWT in small space by blockwise suffix sorting", TCS 2007.
"""

from collections.abc import Iterator

import numpy as np

from jobtide.llm.arrays import stable_argsort

PERIOD = 32
# Every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 1 << 15

_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = np.argmax(_IN_COVER[:, None] & _IN_COVER, axis=2)
_PLACES = np.searchsorted(
    [*DIFFERENCE_COVER, *np.add(DIFFERENCE_COVER, PERIOD)], np.arange(2 * PERIOD)
)
# For each pair of residues, the sample indices of the two shifted positions, relative to the start of their period.
_FIRST_SHIFTED = _PLACES[np.arange(PERIOD)[:, None] + _SHIFTS].ravel()
_SECOND_SHIFTED = _PLACES[np.arange(PERIOD) + _SHIFTS].ravel()


class SuffixSorter:
    """Blockwise suffix sorter that stores the text and sample ranks, and materializes only one bucket at a time."""

    def __init__(self, data: np.ndarray):
        self._padded = np.concatenate([data, np.zeros(PERIOD + 8, np.uint8)])
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample(len(data))

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes in sorted order, bucket by bucket. Suffixes with the same 8-byte prefix share a bucket."""
        sample = self._random.choice(suffixes, len(suffixes) // bucket_size * 16)
        splitters = np.unique(np.sort(self._eight_bytes(sample))[15::16])
        bucket_ids = np.searchsorted(splitters, self._eight_bytes(suffixes)).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket in range(len(splitters) + 1):
            if len(order := suffixes.compress(bucket_ids == bucket)):
                self._break_ties(order, self._sort_by_period(order))
                yield order

    def agree(self, order: np.ndarray, length: int) -> np.ndarray:
        """Return whether each adjacent pair of suffixes shares its first ``length`` bytes. Requires ``length >= 8``."""
        prefixes = self._prefixes(order, length)
        is_match = np.ones(len(order) - 1, bool)
        for offset in (*range(0, length - 8, 8), length - 8):
            keys = np.ndarray(len(order), np.uint64, prefixes, offset, prefixes.strides)
            is_match &= keys[1:] == keys[:-1]
        return is_match

    def _prefixes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Read ``length`` bytes at each position, rounded up to 64-bit words. One gather is much cheaper than one per word."""
        size = -(-length // 8) * 8
        return np.ndarray(
            len(self._padded) - size + 1, f"V{size}", self._padded, strides=(1,)
        )[positions]

    def _eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        return self._prefixes(positions, 8).view(">u8").astype(np.uint64)

    def _sort_by_period(self, order: np.ndarray) -> np.ndarray:
        """Sort in place by the first ``PERIOD`` bytes and return a mask marking the start of each run of ties."""
        words = self._prefixes(order, PERIOD).view(">u8").reshape(-1, PERIOD // 8)
        rows = np.arange(len(order))
        is_run_start = rows == 0
        for keys in words.T:
            _sort_runs(rows, is_run_start, keys.astype(np.uint64).take(rows))
        order[:] = order.take(rows)
        return is_run_start

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Positions past the end rank lowest, decreasing with distance."""
        positions = np.add.outer(
            np.arange(0, size + 2 * PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order = positions[positions < size]
        is_run_start = self._sort_by_period(order)
        order = _sample_index(order)
        step = len(DIFFERENCE_COVER)
        ranks = -np.arange(len(positions), dtype=np.int32)
        while True:
            ranks[order] = np.cumsum(is_run_start, dtype=np.int32)
            if is_run_start.all():
                return ranks
            shifted = order + step
            _sort_runs(
                order,
                is_run_start,
                np.where(
                    shifted < len(order), ranks.take(shifted, mode="clip"), -shifted
                ),
            )
            step *= 2

    def _break_ties(self, order: np.ndarray, is_run_start: np.ndarray) -> None:
        """Quicksort all runs of ties at once, comparing each suffix with its run's pivot by sample rank."""
        indices = np.arange(len(order))
        while len(
            tied := np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        ):
            indices = indices[tied]
            run_starts = np.flatnonzero(is_run_start[tied])
            suffixes = order[indices]
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(
                suffixes[run_starts + self._random.integers(run_lengths)], run_lengths
            )
            residues = (suffixes & PERIOD - 1) * PERIOD + (pivots & PERIOD - 1)
            suffix_ranks = self._ranks.take(
                suffixes // PERIOD * len(DIFFERENCE_COVER)
                + _FIRST_SHIFTED.take(residues)
            )
            pivot_ranks = self._ranks.take(
                pivots // PERIOD * len(DIFFERENCE_COVER)
                + _SECOND_SHIFTED.take(residues)
            )
            partition_ids = np.repeat(3 * run_starts + 1, run_lengths) + np.sign(
                suffix_ranks - pivot_ranks
            )
            permutation = stable_argsort(partition_ids)
            order[indices], is_run_start = (
                suffixes[permutation],
                np.diff(partition_ids[permutation], prepend=-1) != 0,
            )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(DIFFERENCE_COVER) + _PLACES.take(
        positions & PERIOD - 1
    )


def _sort_runs(order: np.ndarray, is_run_start: np.ndarray, keys: np.ndarray) -> None:
    """Sort each run of ``order`` in place by ``keys``, skipping runs whose keys are all equal, and mark the new run starts."""
    if not len(
        key_changes := np.flatnonzero((keys[1:] != keys[:-1]) & ~is_run_start[1:])
    ):
        return
    run_ids = np.cumsum(is_run_start)
    needs_sort = np.zeros(run_ids[-1] + 1, bool)
    needs_sort[run_ids[key_changes]] = True
    indices = np.flatnonzero(needs_sort[run_ids])
    by_key = indices[np.argsort(keys[indices])]
    permutation = by_key[stable_argsort(run_ids[by_key])]
    order[indices], keys = order[permutation], keys[permutation]
    is_run_start[indices[1:]] |= keys[1:] != keys[:-1]
