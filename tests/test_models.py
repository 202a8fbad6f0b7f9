"""Evaluate the models on held-out data and check for data leakage."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from jobtide.market.postings import read_cleaned
from jobtide.models.city_demand import (
    FORECAST_START,
    forecast_cities,
    forecast_city_demand,
)
from jobtide.models.long_listings import predict_long_listings, score_listings
from jobtide.models.role_families import classify_role_family, classify_titles
from jobtide.models.standard_titles import (
    OTHER_ROLE,
    canonical_job_titles,
    rank_roles,
    role_demand_by_month,
    top_roles,
    with_standard_title,
)
from jobtide.models.title_clusters import cluster_job_titles
from jobtide.operators.cleaning import clean_postings
from jobtide.sources.tables import read_table
from tests.rows import (
    to_multiset,
    read_column_values,
    run_reference_sql,
    make_df,
    make_hit,
    posting,
    collect_sorted_tuples,
)


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def test_role_family_error_is_at_most_a_third_of_majority_baseline(spark, sample_dir):
    labels = dict(read_table(spark, sample_dir, "role_labels").collect())
    rows = classify_role_family(spark, sample_dir).collect()
    ((majority_class, _),) = Counter(
        labels[row.ad_id] for row in rows if row.split == "train"
    ).most_common(1)
    test_pairs = [
        (row.predicted_family, labels[row.ad_id]) for row in rows if row.split == "test"
    ]

    assert len(test_pairs) >= 200 and all(0 <= row.confidence <= 1 for row in rows)
    assert 3 * sum(predicted != actual for predicted, actual in test_pairs) <= sum(
        actual != majority_class for _, actual in test_pairs
    )


def test_every_posting_is_assigned_a_split_and_role_family(spark, odd_dir):
    expected = run_reference_sql(odd_dir, "models", "role_label_splits")
    assert collect_sorted_tuples(
        classify_role_family(spark, odd_dir).dropna(), "ad_id", "split"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "training, prediction", [([], (None, None)), ([(1, "analyst")], ("analyst", 1.0))]
)
def test_training_excludes_held_out_and_orphaned_labels(spark, training, prediction):
    postings_df = make_df(
        spark,
        "job_postings",
        [posting(1), posting(2, title=None), posting(5, title="Developer")],
    )
    labels_df = make_df(
        spark, "role_labels", [*training, (2, None), (5, "software"), (99, "orphan")]
    )
    assert (
        collect_sorted_tuples(
            classify_titles(postings_df, labels_df), "predicted_family", "confidence"
        )
        == [prediction] * 3
    )


def test_classifier_supports_high_cardinality_labels(spark):
    ad_ids = [5 * n + 1 for n in range(600)]
    postings_df = make_df(
        spark,
        "job_postings",
        [posting(ad_id, title=f"Job w{ad_id}") for ad_id in ad_ids],
    )
    labels = [(ad_id, f"family {ad_id}") for ad_id in ad_ids]
    assert (
        collect_sorted_tuples(
            classify_titles(postings_df, make_df(spark, "role_labels", labels)),
            "ad_id",
            "predicted_family",
        )
        == labels
    )


def test_title_clusters_explain_at_least_15_percent_of_variance(spark, sample_dir):
    def compute_inertia(word_sets):
        vector_sum = Counter()
        for word_set in word_sets:
            vector_sum.update(dict.fromkeys(word_set, 1 / math.sqrt(len(word_set))))
        return len(word_sets) - sum(
            weight**2 for weight in vector_sum.values()
        ) / len(word_sets)

    clusters = defaultdict(list)
    for title, _, cluster_id in cluster_job_titles(spark, sample_dir).collect():
        clusters[cluster_id].append(frozenset(re.findall(r"[^\W_]+", title)))
    all_word_sets = [word_set for members in clusters.values() for word_set in members]

    assert set(clusters) == set(range(15))
    assert sum(len(set(members)) for members in clusters.values()) == len(
        set(all_word_sets)
    )
    assert sum(map(compute_inertia, clusters.values())) <= 0.85 * compute_inertia(
        all_word_sets
    )


def test_all_titles_with_words_are_clustered_on_small_inputs(spark, odd_dir):
    expected = run_reference_sql(odd_dir, "models", "titles_with_words")
    clustered_df = cluster_job_titles(spark, odd_dir).where(
        col("cluster_id").between(0, 14)
    )
    assert collect_sorted_tuples(clustered_df, "title", "postings") == sorted(expected)


def test_long_listing_model_meets_auc_threshold_on_test_split(spark, large_dir):
    test_rows = (
        predict_long_listings(spark, large_dir).where("split = 'test'").collect()
    )
    ranks = pd.Series([row.probability for row in test_rows]).rank()
    positive_ranks = [rank for rank, row in zip(ranks, test_rows) if row.long_listed]
    n_pos = len(positive_ranks)
    n_neg = len(test_rows) - len(positive_ranks)

    assert min(n_pos, n_neg) >= 100
    assert (sum(positive_ranks) - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) >= 0.68


def test_outcomes_are_labeled_only_for_observable_listings(spark, odd_dir):
    expected = run_reference_sql(odd_dir, "models", "listing_outcomes")
    scored_df = predict_long_listings(spark, odd_dir).where(
        col("probability").between(0, 1)
    )
    assert collect_sorted_tuples(scored_df, "ad_id", "split", "long_listed") == sorted(
        expected
    )


def test_listing_probability_ignores_later_hits_and_held_out_outcomes(spark):
    titles = {
        1: "Senior",
        2: "Junior",
        5: "Senior Zebra",
        10: "Senior Yak",
        15: "Junior",
    }
    hits = [
        make_hit(1, "99"),
        *(
            make_hit(2, str(ad_id), ad_id, title=title)
            for ad_id, title in titles.items()
        ),
    ]
    hits += [make_hit(20, "1"), make_hit(20, "5", 1, title="Junior")]
    probabilities = dict(
        collect_sorted_tuples(
            score_listings(make_df(spark, "search_hits", hits)), "ad_id", "probability"
        )
    )
    assert probabilities[5] == probabilities[10] > probabilities[15]


def test_forecasts_are_unbiased_and_beat_recent_mean_baseline(spark, large_dir):
    rows = forecast_city_demand(spark, large_dir).collect()
    assert sum(row.forecast for row in rows) == pytest.approx(
        sum(row.actual for row in rows), rel=0.3
    )
    assert sum((row.forecast - row.actual) ** 2 for row in rows) <= 0.8 * sum(
        (row.baseline - row.actual) ** 2 for row in rows
    )


def test_city_actuals_and_baseline_match_reference_sql(spark, odd_dir):
    expected = run_reference_sql(odd_dir, "models", "city_actuals_and_baseline")
    forecasts_df = forecast_city_demand(spark, odd_dir).where(
        col("forecast").between(0, 1e6)
    )
    assert to_multiset(forecasts_df.drop("forecast").collect()) == to_multiset(expected)


def test_forecast_does_not_use_future_data(spark, sample_dir):
    cleaned_df = read_cleaned(spark, sample_dir)
    with_future, without_future = (
        to_multiset(forecast_cities(df).drop("actual").collect())
        for df in (cleaned_df, cleaned_df.where(col("posted_at") < FORECAST_START))
    )
    assert with_future == without_future


def test_forecast_preserves_weekly_seasonality_and_dampens_outliers(spark):
    days = [FORECAST_START - timedelta(days=age) for age in range(1, 183)]
    posting_dates = [day for day in days if day.weekday() < 5] * 2 + [
        date(2024, 2, 20)
    ] * 500
    postings_df = make_df(
        spark,
        "job_postings",
        [posting(n, posted_at=day) for n, day in enumerate(posting_dates)],
    )
    forecasts = collect_sorted_tuples(
        forecast_cities(clean_postings(postings_df), days=7), "day", "forecast"
    )
    assert [value for _, value in forecasts] == pytest.approx(
        [2, 0, 0, 2, 2, 2, 2], rel=0.1
    )


def test_forecast_uses_full_history_with_time_decay(spark):
    min_age_days = {"Roma": 1, "Bari": 400, "Pisa": 400 + 364}
    city_days = [
        (city, FORECAST_START - timedelta(days=age + n))
        for city, age in min_age_days.items()
        for n in range(35)
    ]
    rows = [
        posting(n, location=city, posted_at=day)
        for n, (city, day) in enumerate(city_days)
    ]
    forecasts_df = forecast_cities(clean_postings(make_df(spark, "job_postings", rows)))
    totals = dict(forecasts_df.groupBy("city").sum("forecast").collect())
    assert (
        totals["Roma"] > totals["Bari"] == pytest.approx(2 * totals["Pisa"], rel=0.05)
        and totals["Pisa"] > 1
    )


def test_english_and_italian_titles_map_to_standard_role_and_seniority(spark):
    cases = [
        (None, "Other", "unspecified"),
        ("Accountant", "Accountant", "unspecified"),
        ("Analista Dati", "Data Analyst", "unspecified"),
        ("Business Intelligence Developer", "BI Developer", "unspecified"),
        ("Cameriere", "Cameriere", "unspecified"),
        ("Consulente", "Consultant", "unspecified"),
        ("Data Analysts", "Data Analyst", "unspecified"),
        ("Data Engineer Cloud", "Data Engineer", "unspecified"),
        ("Data Platform Engineer", "Data Platform Engineer", "unspecified"),
        ("Data Science Manager", "Data Science Manager", "unspecified"),
        ("HR Manager", "HR Manager", "unspecified"),
        ("Head of Data", "Head of Data", "unspecified"),
        ("International Sales", "International Sales", "unspecified"),
        ("Jr DATA  ANALYST (SQL) - Sanità Rif. 12", "Data Analyst", "junior"),
        ("Lead Generation Specialist", "Lead Generation Specialist", "unspecified"),
        ("Lead ML Engineer", "Machine Learning Engineer", "lead"),
        ("Mechanical Engineer", "Mechanical Engineer", "unspecified"),
        ("QA Engineer", "QA Engineer", "unspecified"),
        ("Responsabile Qualità Dati", "Data Quality Manager", "unspecified"),
        ("Sr. Ingegnere dei Dati\nInizio immediato", "Data Engineer", "senior"),
        ("Stage DBA Cloud", "Database Administrator", "intern"),
        ("Store Manager", "Store Manager", "unspecified"),
        ("Sviluppatrice Back-End Senior", "Backend Developer", "senior"),
        ("Tecnico Ascensori (Jr.), Part Time", "Ascensori Technician", "junior"),
    ]
    assert (
        collect_sorted_tuples(
            with_standard_title(make_df(spark, "title string", cases))
        )
        == cases
    )


def test_standard_titles_meet_accuracy_thresholds_on_manual_labels(spark, sample_dir):
    labels_df = (
        read_table(spark, sample_dir, "title_labels")
        .dropna()
        .toDF("label_id", "title", "true_role", "true_level")
    )
    match_conditions = col("role") == col("true_role"), col("seniority") == col(
        "true_level"
    )
    role_accuracy, seniority_accuracy = (
        with_standard_title(labels_df)
        .agg(*(avg(is_match.cast("int")) for is_match in match_conditions))
        .first()
    )
    assert role_accuracy > 0.9 and seniority_accuracy > 0.95


def test_role_missing_from_glossary_can_rank_first(spark):
    titles = [
        "Beekeeper",
        "Senior BEEKEEPER - Remoto",
        "Cercasi Beekeeper (m/f)",
        "Data Analyst",
        "",
        "Junior",
    ]
    postings_df = make_df(
        spark,
        "job_postings",
        [posting(n, title=title) for n, title in enumerate(titles)],
    )
    assert collect_sorted_tuples(rank_roles(clean_postings(postings_df))) == [
        (1, "Beekeeper", 3),
        (2, "Data Analyst", 1),
    ]


def test_standard_roles_cover_nearly_all_postings_and_report_totals_reconcile(
    spark, sample_dir
):
    role_counts = Counter()
    for row in canonical_job_titles(spark, sample_dir).collect():
        role_counts[row.role] += row.postings

    assert role_counts.total() == len(
        read_column_values(sample_dir, "job_postings", "id")
    )
    assert role_counts.pop(OTHER_ROLE) < 0.02 * role_counts.total()
    ranked = sorted(role_counts.items(), key=lambda item: (-item[1], item[0]))[:15]
    assert collect_sorted_tuples(top_roles(spark, sample_dir)) == [
        (rank + 1, *item) for rank, item in enumerate(ranked)
    ]
    monthly_df = (
        role_demand_by_month(spark, sample_dir)
        .groupBy("month")
        .sum("postings", "share")
    )
    assert to_multiset(monthly_df.collect()) == to_multiset(
        (*month_row, 1)
        for month_row in run_reference_sql(sample_dir, "market", "jobs_by_month")
    )
