"""Compare the shared operators with plain Python, using thresholds low enough to cover every code path."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, least, lit, split

from jobtide.operators.components import connected_components
from jobtide.operators.dedup import deduplicate_run_hits
from jobtide.operators.joins import (
    MAX_BROADCAST_ROWS,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from jobtide.operators.key_sets import KeySet
from jobtide.operators.paging import union_feeds
from jobtide.operators.pairs import explode_pairs
from jobtide.operators.ranking import get_top_values
from jobtide.operators.running import (
    BLOCK_COLUMN,
    apply_skew_aware_window,
    with_preceding_aggregates,
)
from jobtide.operators.terms import Vocabulary
from tests.rows import make_df, make_hit, collect_sorted_tuples


def test_dedup_keeps_first_hit_per_raw_id_and_treats_nulls_as_equal(spark):
    ids = ["7", "007", None, "7", None, ""]
    hits = [make_hit(1, raw_id, pos) for pos, raw_id in enumerate(ids)] + [
        make_hit(1, "7", query_rank=1),
        make_hit(2, "7", 9),
    ]
    deduplicated_df = deduplicate_run_hits(
        make_df(spark, "search_hits", hits[::-1]).repartition(3),
        count("*").alias("copies"),
    )
    assert collect_sorted_tuples(
        deduplicated_df, "run_id", "query_rank", "pos", "id", "copies"
    ) == [
        (1, 0, 0, "7", 3),
        (1, 0, 1, "007", 1),
        (1, 0, 2, None, 2),
        (1, 0, 5, "", 1),
        (2, 0, 9, "7", 1),
    ]


def test_union_feeds_preserves_duplicates_and_feed_order(spark):
    feed_df = make_df(spark, "search_hits", [make_hit(1, "7")]).drop("query_rank")
    assert collect_sorted_tuples(union_feeds(feed_df, feed_df), "query_rank", "id") == [
        (0, "7"),
        (1, "7"),
    ]


def test_top_values_break_ties_by_code_point(spark):
    names_df = make_df(spark, "name string", zip(["z", "z", "🚀", "～", "a", "B"]))
    assert get_top_values(names_df, "name", 4).collect() == [
        (1, "z", 2),
        (2, "B", 1),
        (3, "a", 1),
        (4, "～", 1),
    ]


def test_explode_pairs_emits_each_unordered_pair_once(spark):
    arrays_df = make_df(spark, "text string", zip([None, "x", "a b c"])).select(
        split("text", " ").alias("items")
    )
    assert collect_sorted_tuples(
        explode_pairs(arrays_df, "items", "first", "second")
    ) == [("a", "b"), ("a", "c"), ("b", "c")]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    keys = ["hot"] * 40 + ["unmatched"] * 15 + [None] * 12 + ["cold", "lonely"]
    left_df = make_df(spark, "n bigint, key string", enumerate(keys))
    right_df = make_df(
        spark,
        "key string, value bigint",
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)],
    )
    hot_keys_df = find_hot_keys(
        left_df.groupBy("key").count(), ["key"], "count", rows_per_shard=10
    )

    assert collect_sorted_tuples(hot_keys_df) == [
        (None, 2),
        ("hot", 4),
        ("unmatched", 2),
    ]
    assert collect_sorted_tuples(
        salted_join(left_df, right_df, hot_keys_df, "n", how)
    ) == collect_sorted_tuples(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    "size", [None, MAX_BROADCAST_ROWS + 1], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_plain_join_at_any_size(spark, how, size):
    df = spark.range(30_000).select("id", least("id", lit(5)).alias("key"))
    lookup_df = make_df(spark, "key bigint, value bigint", [(1, 10), (5, 50), (9, 90)])
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, "key", how, size)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "ids, max_broadcast",
    [
        ([], 0),
        ([-1, 3, 300], 3),
        ([-1, 3, 4, 255], 2),
        ([3, 300, 600], 1),
        ([3, 2**40, -(2**63)], 1),
    ],
    ids=["empty", "broadcast", "fine ranges", "coarse ranges", "shuffled"],
)
def test_key_set_filters_consistently_across_join_strategies(spark, ids, max_broadcast):
    rows = sorted(
        (kind, key)
        for kind in "ab"
        for key in (-(2**63), -300, -1, 0, 3, 4, 255, 256, 300, 2**40)
    )
    df = make_df(spark, "kind string, key bigint", rows)
    key_set = KeySet(
        make_df(spark, "key bigint, kind string", [(key, "a") for key in ids]),
        max_broadcast,
    )

    expected = [(kind, key) for kind, key in rows if kind == "a" and key in ids]
    assert collect_sorted_tuples(key_set.keep(df)) == expected
    assert collect_sorted_tuples(key_set.remove(df)) == [
        row for row in rows if row not in expected
    ]


@pytest.mark.parametrize("rows_per_block", [10, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, rows_per_block):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaaaabbbcdefgh"), n, rng.choice([None, *range(-5, 50)]))
        for n in range(150)
    ]
    max_block_sizes = []

    def add_running_aggregates(subset_df):
        if BLOCK_COLUMN in subset_df.columns:
            max_block_sizes.append(
                subset_df.groupBy(BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
            )
        return with_preceding_aggregates(
            subset_df,
            ["key"],
            ["n"],
            sums={"total": col("x")},
            maxima={"peak": col("x")},
        )

    def compute_expected_row(key, n, x):
        preceding = [row[2] for row in rows[:n] if row[0] == key and row[2] is not None]
        return key, n, x, sum(preceding), max(preceding, default=None)

    df = make_df(spark, "key string, n bigint, x bigint", rows).repartition(3)
    result_df = apply_skew_aware_window(
        df, ["key"], ["n"], add_running_aggregates, rows_per_block
    )
    assert collect_sorted_tuples(result_df, "key", "n", "x", "total", "peak") == sorted(
        compute_expected_row(*row) for row in rows
    )
    assert [size <= 2 * rows_per_block for size in max_block_sizes] == (
        [True] if rows_per_block == 10 else []
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(200)),
        *((999, leaf) for leaf in range(300, 500)),
        (5000, 5000),
        (0, 1),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups |= dict.fromkeys(merged, merged)

    by_component = connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).groupBy("component")
    members = [
        sorted(nodes) for _, nodes in by_component.agg(collect_list("node")).collect()
    ]
    assert sorted(members) == sorted(
        sorted(group) for group in set(groups.values()) if len(group) > 1
    )


@pytest.mark.parametrize("max_inline_terms", [0, 100], ids=["joined", "inline"])
def test_vocabulary_tagging_matches_whole_word_regex(spark, max_inline_terms):
    rng = random.Random(7)

    def make_random_text(max_length):
        return "".join(rng.choices("aAbè1_ +<>.", k=rng.randint(0, max_length)))

    def get_expected_labels(value):
        matching = (
            label
            for label, term in terms
            if term and re.search(rf"(?i)(?<!\w){re.escape(term)}(?!\w)", value)
        )
        return sorted(set(matching))

    terms = [(f"label {rng.randrange(25)}", make_random_text(3)) for _ in range(60)]
    texts = [None] + [make_random_text(8) for _ in range(500)]
    vocabulary = Vocabulary(
        make_df(spark, "name string, term string", terms), "name", max_inline_terms
    )
    tagged_df = vocabulary.tag(
        make_df(spark, "n bigint, title string", enumerate(texts)), "title", "found"
    )
    assert collect_sorted_tuples(tagged_df) == [
        (n, value, get_expected_labels(value or "")) for n, value in enumerate(texts)
    ]
