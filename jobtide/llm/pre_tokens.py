"""Vectorized pre-tokenization matching the split rules of a byte-level BPE tokenizer.

Pre-tokens are runs of letters, digits or other symbols (each with an optional leading space),
English contractions, and any remaining whitespace. BPE merges never cross pre-token boundaries.
"""

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from jobtide.llm.arrays import to_binary_array, to_byte_buffer

LETTER, DIGIT, SIGN, SPACE = range(4)
# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def get_added_tokens(tokenizer_json: str) -> list[str]:
    """Return the added tokens, longest first. Raise ``ValueError`` if the tokenizer uses unsupported split rules."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    uses_literal_matching = not any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if config["normalizer"] or not is_byte_level or not uses_literal_matching:
        raise ValueError(
            "a byte-level tokenizer without normalizer, prefix space or stripping tokens is required"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def split_pre_tokens(
    texts: pa.Array, added_tokens: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens as a flat binary array, along with each text's offset into it."""
    data, text_byte_offsets = to_byte_buffer(texts)
    joined_text = data.tobytes().decode()
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_offsets = np.searchsorted(char_to_byte, text_byte_offsets)

    added_spans = _find_added_token_spans(
        joined_text, text_offsets.tolist(), added_tokens
    )
    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[text_offsets] = True
    is_hard_boundary[np.array(added_spans, np.int64)] = True
    is_start = _find_pre_token_starts(code_points, is_hard_boundary)
    for start, end in added_spans:
        is_start[start + 1 : end] = False
    token_offsets = np.flatnonzero(is_start)
    return to_binary_array(data, char_to_byte[token_offsets]), np.searchsorted(
        token_offsets, text_offsets
    )


def _find_added_token_spans(
    joined_text: str, offsets: list[int], added_tokens: list[str]
) -> list[tuple[int, int]]:
    if not any(token in joined_text for token in added_tokens):
        return []
    pattern = re.compile("|".join(map(re.escape, added_tokens)))
    return [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(joined_text, start, end)
    ]


def _find_pre_token_starts(
    code_points: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a pre-token. Rules never match across a hard boundary."""
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[counts > 0] = [
        _classify_code_point(code_point)
        for code_point in np.flatnonzero(counts).tolist()
    ]
    classes = class_lookup[code_points]

    is_start = is_hard_boundary.copy()
    is_last_whitespace = np.append(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_hard_boundary[1:-1],
        False,
    )[: len(code_points)]
    is_prefix_space = is_last_whitespace & (code_points == ord(" "))
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~is_prefix_space[:-1]
    is_start[:-1] |= is_last_whitespace

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


@cache
def _classify_code_point(code_point: int) -> int:
    """Determine the character class by probing ``tokenizers``, so the result matches that library's Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    probes = {LETTER: "a", DIGIT: "1", SIGN: "!"}
    return next(
        (
            char_class
            for char_class, probe in probes.items()
            if len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) == 1
        ),
        SPACE,
    )
