"""Test the four deduplication methods against brute force, with limits low enough to exercise every code path."""

import random
from hashlib import sha256
from importlib.resources import files

import duckdb
import pytest

from jobtide.llm import near_dedup
from jobtide.llm.exact_dedup import (
    Snapshot,
    find_exact_duplicates,
    exact_copy_groups,
    deduplicate_batch,
)
from jobtide.llm.near_dedup import near_duplicate_components, find_near_duplicates
from jobtide.llm.odd_sketches import SimilarityConfig
from jobtide.llm.substring_dedup import remove_repeated_words, repeated_word_removal
from jobtide.llm.suffix_dedup import remove_repeated_bytes, repeated_byte_removal
from tests.llm import brute_force
from tests.llm.texts import collect_by_doc_id, documents, generate_words, replace_words
from tests.rows import make_df, collect_sorted_tuples


def generate_overlapping_texts(seed):
    """Generate small-vocabulary texts that copy spans from one another, keyed by random document ID."""
    rng = random.Random(seed)
    shared_words = generate_words(seed, 30)
    texts = [["a"] * 21, ["é", "b"] * 60]
    for _ in range(150):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        prefix = rng.choices(["a", "A", "é", "bb"], k=rng.randint(1, 25))
        texts.append(
            prefix
            + source[start : start + rng.randint(15, 45)]
            + shared_words[: rng.choice([0, 19, 20, 30])]
        )
    return dict(
        zip(
            rng.sample(range(-(2**40), 2**40), len(texts)),
            (rng.choice("  \n").join(t) for t in texts),
        )
    )


def test_exact_duplicate_groups_match_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = connection.execute(
        (files("jobtide.llm") / "exact_copy_groups.sql").read_text()
    ).fetchall()
    assert collect_sorted_tuples(exact_copy_groups(spark, small_dir)) == sorted(
        expected
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = random.Random(1).choices(
        [*map(str, range(40)), "é", "é", "a", "A", "a "], k=120
    )
    last_id_by_text = {text: n for n, text in enumerate(texts)}
    expected = {
        n: (last_id_by_text[text], texts.count(text)) for n, text in enumerate(texts)
    }
    assert (
        collect_by_doc_id(
            find_exact_duplicates(documents(spark, texts), digest_bits=2),
            "keep_id",
            "group_size",
        )
        == expected
    )


def test_batch_is_deduplicated_against_all_previous_snapshots(spark, tmp_path):
    snapshots = []
    for day, texts in enumerate(
        [{n: f"old {n}" for n in range(100)}, {200: "old 1", 201: "newer"}]
    ):
        docs = documents(spark, texts)
        Snapshot.write(
            f"{tmp_path}/{day}",
            docs,
            deduplicate_batch(docs, snapshots),
            digests_per_shard=30,
        )
        snapshots.append(Snapshot(f"{tmp_path}/{day}", docs))

    unseen_texts = {n: f"stranger {n}" for n in range(1_000, 3_000)}
    batch = {
        5: "old 5",
        300: "old 1",
        301: "old 1",
        302: "newer",
        303: "new",
        304: "new",
    }
    result_df = deduplicate_batch(documents(spark, batch | unseen_texts), snapshots)

    duplicate_of = {5: 5, 300: 1, 301: 1, 302: 201, 303: 304}
    assert collect_by_doc_id(result_df, "keep_id", "kept") == {
        n: (duplicate_of.get(n, n), n not in duplicate_of) for n in batch | unseen_texts
    }
    assert snapshots[0].positives(result_df).count() < 30


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_duplicate_snapshot_ids_do_not_fan_out_with_either_join_strategy(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr("jobtide.operators.joins.MAX_BROADCAST_KEYS", max_broadcast)
    docs = make_df(
        spark,
        "doc_id bigint, text string, keep_id int",
        [(1, "a", 7), (1, "b", 7), (2, None, 7)] * 2,
    )
    snapshot = Snapshot.write(str(tmp_path), docs, deduplicate_batch(docs))
    result_df = deduplicate_batch(
        documents(spark, {10: "a", 11: "b", 12: ""}), [snapshot]
    )
    assert collect_by_doc_id(result_df, "keep_id", "kept") == {
        10: (10, True),
        11: (1, False),
        12: (2, False),
    }


@pytest.mark.parametrize("width, shard_bytes", [(20, 1_000), (3, 1 << 20)])
def test_remove_repeated_words_matches_brute_force(spark, width, shard_bytes):
    texts = generate_overlapping_texts(width)
    result_df = remove_repeated_words(documents(spark, texts), width, shard_bytes)
    assert collect_by_doc_id(result_df) == brute_force.repeated_words(texts, width)


@pytest.mark.parametrize("width, shard_bytes", [(50, 1_000), (8, 1 << 20)])
def test_remove_repeated_bytes_matches_brute_force(spark, width, shard_bytes):
    texts = generate_overlapping_texts(width)
    result_df = remove_repeated_bytes(documents(spark, texts), width, shard_bytes)
    assert collect_by_doc_id(result_df) == brute_force.repeated_bytes(texts, width)


def test_keeps_first_occurrence_when_duplicate_slices_share_a_shard(spark):
    texts = {n: " ".join(generate_words(n % 3, 20)) for n in range(300)}
    for shard_bytes in (5_000, 9_000):
        result_df = remove_repeated_words(
            documents(spark, texts), shard_bytes=shard_bytes
        )
        assert collect_by_doc_id(result_df) == brute_force.repeated_words(texts, 20)


def test_word_removal_on_realistic_documents(spark, small_dir, small_texts):
    expected = brute_force.repeated_words(small_texts, 20)
    assert collect_by_doc_id(repeated_word_removal(spark, small_dir)) == {
        n: (n_words, n_removed, sha256(kept_text.encode()).hexdigest())
        for n, (n_words, n_removed, _, kept_text) in expected.items()
    }


def test_byte_removal_on_realistic_documents(spark, small_dir, small_texts):
    expected = brute_force.repeated_bytes(small_texts, 50)
    assert collect_by_doc_id(repeated_byte_removal(spark, small_dir)) == {
        n: (n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for n, (n_bytes, n_removed, spans, kept_bytes) in expected.items()
    }


def test_near_dedup_on_realistic_documents(spark, small_dir, small_texts):
    assert collect_by_doc_id(
        near_duplicate_components(spark, small_dir)
    ) == brute_force.find_near_duplicate_components(small_texts, 85)


def test_near_dedup_matches_brute_force_for_large_cluster_near_threshold(
    spark, monkeypatch
):
    rng = random.Random(3)
    template = generate_words(1, 150)
    chain_words = generate_words(2, 200)
    boundary_words = generate_words(3, 104)
    variants = [
        replace_words(template, rng.sample(range(150), rng.randint(1, 4)), f"f{n}")
        for n in range(150)
    ]
    sliding_windows = [chain_words[shift : shift + 100] for shift in range(0, 100, 5)]
    short_texts = [
        ["a", "B"],
        ["A", "b"],
        ["É"],
        ["é"],
        ["a"] * 5,
        ["a"] * 9,
        ["a"] * 4,
    ]
    word_lists = [
        *variants,
        *sliding_windows,
        boundary_words,
        boundary_words[:89],
        boundary_words[16:],
        *short_texts,
    ]
    texts = dict(enumerate(map(" ".join, rng.sample(word_lists, len(word_lists)))))
    calls = []
    original_across_blocks = near_dedup._across_blocks
    monkeypatch.setattr(
        near_dedup,
        "_across_blocks",
        lambda members: calls.append(members) or original_across_blocks(members),
    )

    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(0.85), block_shingles=1_500
    )

    assert (
        collect_by_doc_id(result_df)
        == brute_force.find_near_duplicate_components(texts, 85)
        and calls
    )


def test_document_pruned_from_large_bucket_remains_candidate_in_other_buckets(spark):
    large_bucket_ids = range(near_dedup.LARGE_BUCKET_THRESHOLD + 1)
    profiles_df = documents(
        spark,
        {n: generate_words(n, 50) for n in large_bucket_ids}
        | {99: replace_words(generate_words(0, 50), [49])},
    )
    member_rows = [(1, n, 46) for n in large_bucket_ids] + [(2, 0, 46), (2, 99, 46)]
    members_df = make_df(
        spark, "bucket bigint, doc_id bigint, n_shingles bigint", member_rows
    )
    empty_components_df = make_df(spark, "doc_id bigint, component_id bigint", [])
    candidates_df = near_dedup._find_remaining_candidates(
        members_df,
        empty_components_df,
        profiles_df,
        SimilarityConfig(),
        near_dedup.BLOCK_SHINGLES,
    )
    assert collect_sorted_tuples(candidates_df, "bucket", "doc_id") == [(2, 0), (2, 99)]
