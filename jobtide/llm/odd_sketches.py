"""MinHash over word shingles, with LSH band keys to find candidates and odd sketches to estimate similarity.

An odd sketch flips one bit per MinHash sample. Samples shared by two documents cancel in the XOR of
their sketches, so its population count measures only their differences, and is accurate for highly
similar documents. See Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities
using odd sketches", WWW 2014.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobtide.llm.arrays import (
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_tokens,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024
# Maximum false negative rate for a pair exactly at the threshold. Applies separately to banding and to sketches.
MISS_PROBABILITY = 1e-6

_SALTS = mix64(np.arange(1, NUM_PERMUTATIONS + 1))
_MULTIPLIERS = _SALTS.astype(np.uint32) | 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts match if the Jaccard index of their shingle sets is at least ``threshold``.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text without words has no shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0.1 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be between 0.1 and 1, and a shingle needs a word"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid floating-point error when comparing a pair."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def band_samples(self) -> int:
        """The largest number of samples per band that keeps the false negative rate within ``MISS_PROBABILITY``."""
        sizes = range(1, NUM_PERMUTATIONS + 1)
        return max(
            size
            for size in sizes
            if (1 - self.threshold**size) ** (NUM_PERMUTATIONS // size)
            <= MISS_PROBABILITY
        )

    @cached_property
    def max_odd_bits(self) -> int:
        """The Hamming distance cutoff for sketches of similar texts: two bits per sample that may differ."""
        p_match = self.threshold
        binomial_pmf = (
            math.comb(NUM_PERMUTATIONS, k)
            * (1 - p_match) ** k
            * p_match ** (NUM_PERMUTATIONS - k)
            for k in range(NUM_PERMUTATIONS + 1)
        )
        return 2 * next(
            k
            for k, cdf in enumerate(accumulate(binomial_pmf))
            if cdf >= 1 - MISS_PROBABILITY
        )

    def reached(self, overlap, size, other_size):
        """Check whether sets of these sizes with ``overlap`` common shingles meet the threshold.

        Accepts scalars, arrays or columns.
        """
        numerator, denominator = self.ratio
        return overlap * denominator >= (size + other_size - overlap) * numerator

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a text, for exact comparison."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and each text's offset into the hashes."""
        words = split_tokens(pc.ascii_lower(texts))
        pad_len = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_len), 0)
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - pad_len, n_words > 0)
        starts = words.offsets[:-1] + pad_len * np.arange(len(texts))
        hashes = hash_ngrams(padded, range(self.shingle_words))[
            concat_ranges(starts, counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        distinct_idx = np.flatnonzero(is_run_start[:-1])
        return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band for each row of samples."""
        num_bands = NUM_PERMUTATIONS // self.band_samples
        return (
            samples[:, : num_bands * self.band_samples]
            .reshape(len(samples), num_bands, -1)
            .sum(2)
            .view(np.int64)
        )


def compute_minhash_samples(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the MinHash value for each text and permutation, rehashed with a per-permutation salt."""
    values = (hashes >> 32).astype(np.uint32)
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    permuted = np.empty_like(values)
    min_hashes = np.zeros((len(has_shingles), NUM_PERMUTATIONS), np.uint64)
    minima = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
        for factor in _MULTIPLIERS
    ]
    min_hashes[has_shingles] = np.stack(minima, axis=1)
    return mix64(min_hashes + _SALTS)


def build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Build one odd sketch per row, packed into 64-bit words. Each bit is the parity of its sample count."""
    bit_indices = np.arange(len(samples))[:, None] * SKETCH_BITS + (
        samples % SKETCH_BITS
    ).view(np.int64)
    flip_counts = np.bincount(bit_indices.ravel(), minlength=len(samples) * SKETCH_BITS)
    return (
        np.packbits((flip_counts & 1).astype(bool))
        .view(np.int64)
        .reshape(len(samples), SKETCH_BITS // 64)
    )


def hamming_distances(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each sketch and ``other``."""
    return np.bitwise_count((sketches ^ other).view(np.uint64)).sum(-1, dtype=np.int64)


def estimate_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard index from sketch Hamming distances, correcting for bit flips that cancel out."""
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / math.e)
    )
