"""Encode texts word by word, caching each word's token ids for the lifetime of the worker process."""

from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from jobtide.llm.arrays import to_binary_array, split_tokens, to_byte_buffer

SLOT_BITS = 23
MAX_BYTES = 96 << 20
# The tokenizers library allocates about 1 KB per encoding, even for very short texts.
TEXTS_PER_CALL = 1_024


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Return each text's token ids as packed uint32 values, without adding special tokens."""
    batches = (
        texts[start : start + TEXTS_PER_CALL]
        for start in range(0, len(texts), TEXTS_PER_CALL)
    )
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return [array("I", encoding.ids).tobytes() for encoding in encodings]


class WordTokenCache:
    """Cache that interleaves words and their token ids in one buffer, using a third of the memory of a dict.

    Words are looked up by hash slot and compared byte for byte to detect collisions. The cache is
    cleared once it exceeds ``max_bytes``.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        slot_bits: int = SLOT_BITS,
        max_bytes: int = MAX_BYTES,
    ):
        self._tokenizer = tokenizer
        self._slot_bits = slot_bits
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all token ids and each text's offset into it."""
        if len(self._data) + len(self._edges) * self._edges.itemsize > self._max_bytes:
            self._forget()
        tokens = split_tokens(texts)
        words = tokens.strings()
        slots = (tokens.hashes() >> 64 - self._slot_bits).view(np.int64)
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._take(entries), words).to_numpy(False)
        )
        new_words = words.take(misses).dictionary_encode()
        entries[misses] = (
            self._add(new_words.dictionary.to_numpy(False).tolist())
            + 2 * new_words.indices.to_numpy()
        )
        self._slots[slots[misses]] = entries[misses]
        data, word_offsets = to_byte_buffer(self._take(entries + 1))
        return data, word_offsets[tokens.offsets]

    def _forget(self) -> None:
        """Clear the cache, pointing every slot at an empty sentinel entry that matches no word."""
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._data, self._edges = bytearray(), array("q", [0, 0])

    def _take(self, entries: np.ndarray) -> pa.Array:
        return to_binary_array(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._edges, np.int64)
        ).take(entries)

    def _add(self, words: list[bytes]) -> int:
        """Append each word and its token ids, and return the index of the first new entry."""
        first_entry = len(self._edges) - 1
        values = list(
            chain.from_iterable(
                zip(
                    words, encode_texts(self._tokenizer, list(map(bytes.decode, words)))
                )
            )
        )
        self._edges.frombytes(
            (
                len(self._data) + np.fromiter(map(len, values), np.int64).cumsum()
            ).tobytes()
        )
        self._data += b"".join(values)
        return first_entry
