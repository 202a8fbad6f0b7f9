"""Test decontamination on injected benchmark passages, and the quality and toxicity models on held-out labels."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, when

from jobtide.llm.corpus import read_corpus_table
from jobtide.llm.decontamination import find_overlaps, flag_contaminated
from jobtide.llm.quality import gumbel_top_k, select_target_corpus, resample
from jobtide.llm.toxicity import score_toxicity, toxicity_scores, train_toxicity
from tests.llm.texts import collect_by_doc_id, documents, generate_words, replace_words
from tests.rows import make_df, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def test_overlaps_match_brute_force_alignment(spark):
    rng = random.Random(1)
    items = [generate_words(n, size, 30) for n, size in enumerate([11, 13, 40, 300])]
    texts = []
    for n in range(60):
        item = rng.choice(items)
        start = rng.choice([0, rng.randrange(len(item))])
        mutated_item = replace_words(
            item, rng.sample(range(len(item)), len(item) // rng.randint(3, 14))
        )
        texts.append(
            generate_words(100 + n, rng.choice([0, 5, 245]), 30)
            + mutated_item[start : start + 60]
        )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            matches_by_shift = {}
            for pos, word in enumerate(text):
                for shift in (
                    pos - item_pos
                    for item_pos, item_word in enumerate(item)
                    if item_word == word
                ):
                    matches_by_shift.setdefault(shift, []).append(pos)
            for shift, matches in matches_by_shift.items():
                windows = (
                    matches[n : n + 11]
                    for n in range(len(matches) - 10)
                    if matches[n + 10] - matches[n] < 13
                )
                if covered := sorted({pos for window in windows for pos in window}):
                    first, last = covered[0], covered[-1]
                    expected.append(
                        (
                            doc_id,
                            item_id,
                            first,
                            first - shift,
                            last - first + 1,
                            len(covered),
                        )
                    )

    result_df = find_overlaps(
        documents(spark, texts), documents(spark, items).toDF("item_id", "text")
    )
    assert (
        collect_sorted_tuples(result_df) == sorted(expected) and 20 < len(expected) < 55
    )


def test_decontamination_ignores_case_and_punctuation_and_requires_full_match_for_short_items(
    spark,
):
    long_item = generate_words(1, 20)
    short_item = generate_words(2, 8)
    tiny_item = generate_words(3, 7)
    items = [
        (1, " ".join(["é", *long_item])),
        (2, " ".join(short_item)),
        (3, " ".join(tiny_item)),
        (4, None),
        (None, ""),
    ]
    texts = [
        "“É” " + "—\n".join(long_item).upper(),
        ["x", *short_item, "y"],
        short_item[1:],
        tiny_item,
        long_item[:10],
        long_item[10:],
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items * 2)
    )
    assert collect_by_doc_id(flagged_df) == {
        0: (True, 1, 21, 1),
        1: (True, 1, 8, 2),
    } | dict.fromkeys(range(2, 6), (False, 0, 0, None))


def test_gumbel_top_k_samples_proportionally_to_weights(spark):
    is_high_weight = col("id") % 2 == 1
    weights_df = spark.range(40_000).select(
        col("id").alias("doc_id"), when(is_high_weight, math.log(3)).otherwise(0.0)
    )
    ranked_rows = gumbel_top_k(weights_df.toDF("doc_id", "log_weight"), 2_000).collect()

    assert sorted(row.draw for row in ranked_rows) == list(range(40_000))
    sample_counts = Counter(row.doc_id % 2 for row in ranked_rows if row.kept)
    assert sample_counts.total() == 2_000 and sample_counts[1] / sample_counts[
        0
    ] == pytest.approx(3, rel=0.15)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_resampling_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, request, tables
):
    docs, labels = (
        read_corpus_table(spark, request.getfixturevalue(tables), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    selection_df = resample(
        docs, select_target_corpus(docs, labels.filter(~is_held_out))
    )
    keep_rates_df = (
        selection_df.join(labels.filter(is_held_out), "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_detects_toxicity_in_held_out_documents(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01


def test_locates_toxic_sentences_using_only_document_labels(spark):
    def make_sentences(seed):
        return [" ".join(generate_words(10 * seed + n, 6, 50)) + ". " for n in range(8)]

    # The insult is made up for the test.
    insults = [["Grumblefink "] * (n % 3 == 0) for n in range(150)]
    texts = [
        "".join(make_sentences(n)[: n % 8] + insult + make_sentences(n)[n % 8 :])
        for n, insult in enumerate(insults)
    ]
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 3 == 0)) for n in range(150)]
    )
    model = train_toxicity(documents(spark, texts), labels, max_documents=40)

    unseen_texts = [
        "İ w1. W2 GRUMBLEFINK w3! w4\nw5 grumblefinks",
        "".join(make_sentences(999) * 20),
    ]
    predictions = collect_by_doc_id(
        score_toxicity(documents(spark, unseen_texts), model)
    )
    (toxic_score, toxic_spans), (clean_score, clean_doc_spans) = (
        predictions[0],
        predictions[1],
    )
    assert [(span.sentence, span.text) for span in toxic_spans][:1] == [
        (1, "W2 GRUMBLEFINK w3! ")
    ]
    assert toxic_score == pytest.approx(
        1 - math.prod(1 - span.score for span in toxic_spans), abs=0.01
    )
    assert toxic_score > 0.9 and clean_score < 0.2 and not clean_doc_spans
