"""The array code that runs inside tasks, against plain Python."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import decoders, pre_tokenizers

from jobtide.llm.arrays import split_tokens
from jobtide.llm.decontamination import (
    SEED_MASKS,
    MIN_ITEM_WORDS,
    MAX_SUBSTITUTIONS,
    WINDOW,
)
from jobtide.llm.differencing import partition_lengths, pack_windows
from jobtide.llm.fm_index import FMIndex, WaveletTree
from jobtide.llm.fuse_filter import FuseFilter
from jobtide.llm.odd_sketches import (
    SimilarityConfig,
    estimate_similarity,
    compute_minhash_samples,
    hamming_distances,
    build_odd_sketches,
)
from jobtide.llm.pre_tokens import split_pre_tokens
from jobtide.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.texts import generate_words, replace_words

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def texts_strategy(*parts):
    return st.lists(
        st.lists(st.sampled_from(parts), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )


def repetitive_sequence_strategy(symbols):
    runs = st.tuples(
        st.lists(st.sampled_from(symbols), min_size=1, max_size=4), st.integers(1, 40)
    )
    return st.lists(runs, min_size=1, max_size=4).map(
        lambda parts: [x for unit, times in parts for x in unit * times]
    )


@hypothesis_settings
@given(texts_strategy("a", "abcdefgh", "\0", "é", "\xa0", "\x1c", *" \t\n\v\f\r"))
def test_words_are_split_at_ascii_white_space_and_hash_alike_only_if_equal(texts):
    tokens = split_tokens(pa.array(["skipped", *texts])[1:])
    words = tokens.strings().to_pylist()
    assert [words[first:end] for first, end in pairwise(tokens.offsets)] == [
        text.encode().split() for text in texts
    ]
    assert (
        len(set(words))
        == len(set(tokens.hashes()))
        == len(set(zip(words, tokens.hashes())))
    )


@hypothesis_settings
@given(texts_strategy(*"''  stdmlrevé1٣!\n\t\xa0\x1c\x85 ́🚀", "ll", "'re"))
def test_pre_tokens_are_those_of_the_library(texts):
    cutter = pre_tokenizers.ByteLevel(add_prefix_space=False)
    decoder = decoders.ByteLevel()
    found, offsets = split_pre_tokens(pa.array(texts), [])
    assert [found[first:end].to_pylist() for first, end in pairwise(offsets)] == [
        [decoder.decode([piece]).encode() for piece, _ in cutter.pre_tokenize_str(text)]
        for text in texts
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100, 60_000])
def test_a_fuse_filter_admits_all_its_keys_and_one_stranger_in_256(size):
    keys = np.arange(-5, size - 5)
    built = FuseFilter.build(np.tile(keys, 2))
    assert built.may_contain(keys).all()
    assert built.may_contain(np.arange(size, size + 200_000)).mean() == pytest.approx(
        1 / 256, rel=0.2
    )
    assert size < 1_000 or 8 * built.cells.nbytes / size < 10


def test_the_cover_has_every_difference():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@hypothesis_settings
@given(
    repetitive_sequence_strategy([0, 1, 255]).map(bytes), st.sampled_from([16, 10_000])
)
def test_the_buckets_make_up_the_suffix_array(text, bucket_suffixes):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_suffixes
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_a_bucket_is_a_small_part_of_the_suffix_array():
    text = np.frombuffer(" ".join(generate_words(1, 2_000) * 3).encode(), np.uint8)
    assert (
        max(map(len, SuffixSorter(text).buckets(np.arange(len(text)), 1_000))) < 2_500
    )


def test_a_wavelet_tree_counts_equal_and_smaller_values():
    draw = np.random.default_rng(2)
    values = draw.integers(0, 32, 640)
    asked = draw.integers(0, 32, 300)
    bounds = np.sort(draw.choice(641, (2, 300)), 0)
    leaves, smaller = WaveletTree(values).descend(bounds, asked)
    differences = [values[low:high] - value for low, high, value in zip(*bounds, asked)]
    assert list(zip(leaves[1] - leaves[0], smaller)) == [
        ((each == 0).sum(), (each < 0).sum()) for each in differences
    ]


@settings(hypothesis_settings, max_examples=40)
@given(
    st.lists(
        repetitive_sequence_strategy([1, 2, 3]).map(lambda part: bytes(part[:32])),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_are_the_longest_earlier_matches(parts):
    text = b"".join(part + b"\0" for part in parts)
    ends = np.array([place for place, symbol in enumerate(text) if not symbol])
    symbols = np.array(list(text))
    found = FMIndex(symbols, 32).matching_statistics(
        symbols, np.append(0, ends[:-1] + 1), ends
    )
    assert found.tolist() == [
        sum(
            text.find(text[start : end + 1]) < start
            for end in range(start, text.index(0, start))
        )
        for start in range(len(text))
    ]


def test_some_mask_survives_any_substitutions_in_a_window():
    placings = [
        {shift + place for place, mark in enumerate(mask) if mark == "#"}
        for mask in SEED_MASKS
        for shift in range(WINDOW - len(mask) + 1)
    ]
    assert all(
        any(map(set(lost).isdisjoint, placings))
        for lost in combinations(range(WINDOW), MAX_SUBSTITUTIONS)
    )
    assert min(map(len, SEED_MASKS)) <= MIN_ITEM_WORDS


@pytest.mark.parametrize("windows", [1, 2, 3, 17, 80])
def test_differencing_equals_the_method_on_full_tuples(windows):
    lengths = random.Random(windows).sample(range(1, 10**9), 60)
    partials = [[0] * (windows - 1) + [length] for length in lengths]
    while len(partials) > 1:
        partials.sort(key=lambda loads: loads[-1] - loads[0])
        partials.append(sorted(map(sum, zip(partials.pop(), partials.pop()[::-1]))))
    assert sorted(load for load, _ in partition_lengths(lengths, windows)) == [
        load for load in partials[0] if load
    ]


def test_the_window_count_rises_when_the_capacity_is_exceeded():
    assert sorted(load for load, _ in partition_lengths([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert [
        len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]
    assert pack_windows([], 8) == []
    with pytest.raises(ValueError, match="between 1 and 7"):
        pack_windows([8], 7)


def test_odd_sketches_estimate_high_similarities_closely():
    similarity, errors = SimilarityConfig(), []
    for seed in range(100):
        words = generate_words(seed, 300)
        texts = [
            " ".join(words),
            " ".join(replace_words(words, range(20, 300, 50 + 2 * seed))),
        ]
        samples = compute_minhash_samples(*similarity.hashed_shingles(pa.array(texts)))
        first, second = (similarity.shingles(text.encode()) for text in texts)
        differing = hamming_distances(*build_odd_sketches(samples))
        assert (
            differing <= similarity.max_odd_bits
            and np.equal(*similarity.band_keys(samples)).any()
        )
        errors.append(
            estimate_similarity(differing) - len(first & second) / len(first | second)
        )
    assert abs(np.mean(errors)) < 0.007 and np.std(errors) < 0.025
