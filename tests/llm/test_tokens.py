"""Tests for token counting and sequence packing, using the tokenizers library as the reference."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jobtide.llm import packing, token_counts
from jobtide.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    packed_pieces,
)
from jobtide.llm.token_counts import count_tokens, document_token_counts
from jobtide.llm.tokenizer_files import resolve_tokenizer_path
from jobtide.llm.word_memo import WordTokenCache
from tests.llm.texts import collect_by_doc_id, documents

# Fragments that tokenizers treat specially, used to generate synthetic text.
TEXT_FRAGMENTS = [
    *"  \n\t\xa0\x1c\0'sa1!ΣİÉ́中🚀",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|end",
    "oftext|>",
]


def noise(seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(400)
    ] + ["<|end", "oftext|>", "7"]


def encode(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("max_common", [0, 20])
def test_token_counts_match_reference_for_each_join_strategy(spark, max_common):
    texts = noise(max_common)
    counts = count_tokens(
        documents(spark, texts),
        resolve_tokenizer_path(token_counts.TOKENIZER),
        max_common,
    )
    expected = zip(texts, encode(token_counts.TOKENIZER, texts))
    assert collect_by_doc_id(counts) == {
        n: (len(text.encode()), len(ids)) for n, (text, ids) in enumerate(expected)
    }


def test_token_counts_match_reference_for_realistic_documents(
    spark, small_dir, small_texts
):
    expected = zip(
        small_texts, map(len, encode(token_counts.TOKENIZER, small_texts.values()))
    )
    counts = collect_by_doc_id(
        document_token_counts(spark, small_dir), "n_tokens", "over_limit"
    )
    assert counts == {
        doc_id: (n_tokens, n_tokens > 1024) for doc_id, n_tokens in expected
    }


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["a"]), resolve_tokenizer_path(packing.TOKENIZER))


def test_word_cache_handles_hash_collisions_and_overflow():
    cache = WordTokenCache(
        Tokenizer.from_file(resolve_tokenizer_path(packing.TOKENIZER)),
        slot_bits=6,
        max_bytes=150_000,
    )
    for texts in [[""], *map(noise, (1, 1, 2, 3, 1))]:
        data, offsets = cache.encode(pa.array(texts))
        actual = [
            data[start:end].view("<u4").tolist() for start, end in pairwise(offsets)
        ]
        assert actual == encode(packing.TOKENIZER, texts)


@pytest.mark.parametrize(
    "name, by_word", [(packing.TOKENIZER, True), (token_counts.TOKENIZER, False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    texts = noise(2)
    packed_df = pack_chunks(
        tokenize_and_chunk(
            documents(spark, texts), resolve_tokenizer_path(name), 33, by_word=by_word
        ),
        33,
        150,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 33, pad_id=70_000).collect()
    }

    restored_ids = defaultdict(list)
    for chunk in sorted(packed_df.collect()):
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored_ids[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert restored_ids == {
        n: [*ids, packing.EOS_TOKEN_ID] for n, ids in enumerate(encode(name, texts))
    }
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 33 - sequence.n_tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [70_000] * padding
        )


def test_packs_realistic_documents_contiguously_with_low_padding(
    spark, small_dir, small_texts
):
    encoded = encode(packing.TOKENIZER, small_texts.values())
    ids_by_doc = {
        doc_id: np.array([*token_ids, 2], "<u4")
        for doc_id, token_ids in zip(small_texts, encoded)
    }
    sequence_lengths = defaultdict(int)
    for chunk in packed_pieces(spark, small_dir).orderBy("offset").collect():
        assert (chunk.offset, chunk.doc_tokens) == (
            sequence_lengths[chunk.sequence_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        sequence_lengths[chunk.sequence_id] += chunk.length

    assert max(sequence_lengths.values()) <= 4096
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.95 * 4096 * len(sequence_lengths)
    )
