"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are split only when they exceed the sequence length. Chunks are hash-partitioned into
groups of bounded size, so each group reflects the length distribution of the corpus. Each group is
then packed into balanced sequences by multiway differencing. That step shuffles only the chunk
lengths, not the token IDs.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from jobtide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_binary_array,
    concat_ranges,
    find_runs,
    to_byte_buffer,
)
from jobtide.llm.corpus import read_corpus_table, stored, get_texts_by_id
from jobtide.llm.differencing import pack_windows
from jobtide.llm.tasks import Columns, map_batches, map_groups
from jobtide.llm.tokenizer_files import (
    load_tokenizer,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from jobtide.llm.word_memo import WordTokenCache, encode_texts

TOKENIZER = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2

TOKEN_ID_BYTES = 4
CHUNKS_PER_GROUP = 8_192

CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
PLACEMENT_SCHEMA = "doc_id bigint, start bigint, sequence_id bigint, offset bigint"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into chunks of at most ``max_length`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, where ``ids`` holds little-endian uint32
    values. With ``by_word``, words are encoded individually and cached. This is several times
    faster, but only correct for tokenizers that discard whitespace.

    Null or empty text yields one chunk containing only the EOS token. Rows with a null ID are
    dropped, rows are deduplicated by ID, extra columns are ignored, and empty input yields no chunks.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        data, byte_offsets = _encode(batch["text"], tokenizer_broadcast.value, by_word)
        ids = np.insert(data.view("<u4"), byte_offsets[1:] // TOKEN_ID_BYTES, eos_id)
        doc_tokens = np.diff(byte_offsets) // TOKEN_ID_BYTES + 1
        counts = -(-doc_tokens // max_length)
        rows = offsets_to_segment_ids(lengths_to_offsets(counts))
        starts = concat_ranges(np.zeros_like(counts), counts) * max_length
        lengths = np.minimum(doc_tokens[rows] - starts, max_length)
        chunks = to_binary_array(
            ids.view(np.uint8), lengths_to_offsets(lengths) * TOKEN_ID_BYTES
        )
        return batch["doc_id"].take(rows), starts, lengths, doc_tokens[rows], chunks

    return map_batches(get_texts_by_id(docs), chunk_batch, CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    max_length: int = MAX_SEQUENCE_LENGTH,
    chunks_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Input columns are preserved. Sequence IDs are unique but not consecutive. The result is
    independent of row order: ties in length are broken by ``doc_id`` and ``start``.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    num_groups = chunks.count() // chunks_per_group + 1
    sort_cols = ["group", "doc_id", "start"]
    lengths = chunks.withColumn(
        "group", pmod(xxhash64("doc_id", "start"), lit(num_groups))
    ).select(*sort_cols, "length")
    placements = map_groups(
        lengths,
        sort_cols,
        lambda batch: _assign_sequences(batch, max_length),
        PLACEMENT_SCHEMA,
        None,
        numbered_groups=num_groups,
    )
    return chunks.join(placements, ["doc_id", "start"])


def assemble_sequences(
    packed: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, n_tokens, offsets, ids)`` rows.

    ``offsets`` holds the start of each chunk. A sequence is padded to ``max_length`` unless its
    length is already a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(
        ids, max_length * TOKEN_ID_BYTES, lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    )
    output_ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        output_ids.alias("ids"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's placement under the default settings, with a CRC32 checksum instead of its token IDs."""
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(TOKENIZER), by_word=True)
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the placement of each chunk."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def _encode(
    texts: pa.Array, tokenizer_json: str, by_word: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs of all texts as one byte buffer, along with each text's byte offset."""
    if by_word:
        return _get_word_cache(tokenizer_json).encode(texts)
    return to_byte_buffer(
        pa.array(
            encode_texts(load_tokenizer(tokenizer_json), texts.to_pylist()), pa.binary()
        )
    )


@lru_cache(maxsize=1)
def _get_word_cache(tokenizer_json: str) -> WordTokenCache:
    return WordTokenCache(load_tokenizer(tokenizer_json))


def _assign_sequences(batch: pa.RecordBatch, max_length: int) -> Columns:
    groups = batch["group"].to_numpy()
    lengths = batch["length"].to_numpy()
    sequence_ids, offsets = np.zeros((2, len(batch)), np.int64)
    for start, size in zip(*find_runs(groups)):
        bins = pack_windows(lengths[start : start + size].tolist(), max_length)
        rows = start + np.concatenate(bins)
        bin_offsets = lengths_to_offsets([len(bin_rows) for bin_rows in bins])
        bin_ids = offsets_to_segment_ids(bin_offsets)
        token_offsets = lengths_to_offsets(lengths[rows])
        sequence_ids[rows], offsets[rows] = (
            groups[start] << 32 | bin_ids,
            token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
        )
    return batch["doc_id"], batch["start"], sequence_ids, offsets
