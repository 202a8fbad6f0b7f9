"""A static membership filter for 64-bit keys, with about nine bits per key and a 1/256 false positive rate.

See Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters", JEA 2022.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from jobtide.llm.arrays import mix64


class FuseFilter(NamedTuple):
    """A binary fuse filter. Each key maps to three cells in consecutive segments, whose XOR is its fingerprint."""

    seed: int
    segment_bits: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Segment length and space overhead follow the paper's 3-wise construction.
        segment_bits = min(int(math.log(size, 3.33) + 2.25), 16)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1_000_000, size))
        num_segments = max(math.ceil(capacity / (1 << segment_bits)), 3)
        for seed in count():
            candidate = cls(
                seed, segment_bits, np.zeros(num_segments << segment_bits, np.uint8)
            )
            cell_indices, fingerprints = candidate._locate(keys)
            if (layers := _peel(cell_indices, len(candidate.cells))) is not None:
                for peeled, singletons in reversed(layers):
                    candidate.cells[singletons] = fingerprints[peeled] ^ candidate._xor(
                        cell_indices[:, peeled]
                    )
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        cell_indices, fingerprints = self._locate(keys)
        return self._xor(cell_indices) == fingerprints

    def _xor(self, cell_indices: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(self.cells[cell_indices])

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        segment = mix64(hashes) % ((len(self.cells) >> self.segment_bits) - 2)
        offset_mask = (1 << self.segment_bits) - 1
        cell_indices = [
            ((segment + i) << self.segment_bits) + (hashes >> 16 * i & offset_mask)
            for i in range(3)
        ]
        return np.array(cell_indices, np.int64), (hashes >> 56).astype(np.uint8)


def _peel(
    cell_indices: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Repeatedly peel keys that map to a singleton cell. Return the peeled layers, or None if any keys remain."""
    degrees = np.bincount(cell_indices.ravel(), minlength=num_cells)
    key_sums = np.bincount(
        cell_indices.ravel(), np.tile(np.arange(cell_indices.shape[1]), 3), num_cells
    ).astype(np.int64)
    singletons = np.flatnonzero(degrees == 1)
    layers = []
    while len(singletons):
        peeled, first_idx = np.unique(key_sums[singletons], return_index=True)
        layers.append((peeled, singletons[first_idx]))
        affected_cells = cell_indices[:, peeled].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_sums, affected_cells, np.tile(peeled, 3))
        singletons = affected_cells[degrees[affected_cells] == 1]
    return None if degrees.any() else layers
