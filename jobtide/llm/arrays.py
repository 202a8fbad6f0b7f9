"""Vectorized tokenization and hashing of text batches, without creating a Python object per token."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Lookup tables from byte to character class. A token is a run of one class; class 0 marks delimiters.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
WORDS_AND_MARKS = bytes(
    is_non_space + is_alnum for is_non_space, is_alnum in zip(NON_SPACE, ALPHANUMERIC)
)


class Tokens(NamedTuple):
    """A tokenized batch of texts. Token i is ``data[starts[i]:ends[i]]``, and text t starts at token ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``prefix_length`` bytes."""
        lengths = (
            self.ends - self.starts
            if prefix_length is None
            else np.minimum(self.ends - self.starts, prefix_length)
        )
        blocks = sliding_uint64_view(self.data)
        hashes = (
            blocks[self.starts] & _LOW_BYTES.take(lengths, mode="clip")
        ) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            extra_blocks = (lengths[long_indices] - 1) >> 3
            token_indices = np.repeat(long_indices, extra_blocks)
            byte_offsets = concat_ranges(np.ones_like(extra_blocks), extra_blocks) << 3
            tail_blocks = blocks[
                self.starts[token_indices] + byte_offsets
            ] & _LOW_BYTES.take(lengths[token_indices] - byte_offsets, mode="clip")
            np.add.at(
                hashes,
                token_indices,
                mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            )
        return mix64(hashes)

    def strings(self) -> pa.Array:
        """Return the tokens as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(token_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram of tokens at ``i + offset`` for each start i where it fits. Offsets must be ascending."""
    num_ngrams = max(len(token_hashes) - offsets[-1], 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in offsets:
        ngram_hashes += token_hashes[offset : offset + num_ngrams]
        ngram_hashes *= GOLDEN_RATIO_64
    return ngram_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive elements that are equal on all keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of unsigned 32-bit keys using NumPy's much faster value sort."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & 0xFFFFFFFF


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_uint64_view(
    data: np.ndarray, byte_order: str = "<", padding: int = 8
) -> np.ndarray:
    """Return the uint64 starting at each byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(padding, np.uint8)])
    return np.ndarray(len(padded) - 7, f"{byte_order}u8", padded, strides=(1,))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. The input must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and value offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def split_tokens(texts: pa.Array, class_table: bytes = NON_SPACE) -> Tokens:
    """Tokenize each text, splitting on ASCII whitespace by default."""
    data, text_offsets = to_byte_buffer(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    in_token = byte_classes > 0
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    return Tokens(
        data,
        starts,
        np.flatnonzero(is_boundary[1:] & in_token) + 1,
        np.searchsorted(starts, text_offsets),
    )


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII spaces and symbols with ``_`` so that ``ALPHANUMERIC`` splits on them."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", "_"
    )
