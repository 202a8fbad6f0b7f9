"""Classify postings into role families with a model trained on hand-labelled titles.

The model is naive Bayes over title unigrams and bigrams. It is stored as a table of counts and joined
to the distinct titles, so there is no limit on vocabulary size or the number of families.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    exp,
    explode,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    when,
)

from jobtide.functions.text import folded, word_bigrams, split_words
from jobtide.models.holdout import assign_train_test_split
from jobtide.operators.joins import find_hot_keys, lookup_join, salted_join
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_table

# Weight of a term's overall rate when interpolated with its per-family rate (Jelinek-Mercer smoothing).
# A term then has the same weight in every family where it is unseen, so those rows can be omitted.
SMOOTHING = 0.05

# Sentinel term added to every title to hold the class priors.
_PRIOR_TERM = ""


def classify_titles(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each posting's ``split``, ``predicted_family`` and prediction ``confidence``.

    Held-out labels are excluded from training. Without training labels, the prediction and confidence are null.
    """
    split = when(col("role_family").isNull(), "unlabelled").otherwise(
        assign_train_test_split()
    )
    titles = (
        postings.select("ad_id", folded("title").alias("title"))
        .join(labels.select("ad_id", "role_family"), "ad_id", "left")
        .withColumn("split", split)
    )
    training_label = when(col("split") == "train", col("role_family")).alias(
        "role_family"
    )
    title_label_counts = materialize(
        titles.groupBy("title", training_label).count(), "titles"
    )
    title_counts = title_label_counts.groupBy("title").agg(
        F.sum("count").alias("count")
    )
    predictions = _predict(
        title_counts, _count_terms(title_label_counts.dropna(subset="role_family"))
    )
    classified = salted_join(
        titles,
        predictions,
        find_hot_keys(title_counts, ["title"], "count"),
        "ad_id",
        "left",
    )
    return classified.select("ad_id", "split", "predicted_family", "confidence")


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count training postings by term and role family, returning ``(term, role_family, count)``."""
    return materialize(
        _with_terms(examples)
        .groupBy("term", "role_family")
        .agg(F.sum("count").alias("count")),
        "terms",
    )


def _compute_term_weights(counts: DataFrame) -> DataFrame:
    """Return ``(term, role_family, weight)``, where the weight is the term's contribution to the family's log odds."""
    count = col("count")
    is_prior = col("term") == _PRIOR_TERM
    family_totals = counts.filter(is_prior).select(
        "role_family", count.alias("in_family")
    )
    term_totals = counts.groupBy("term").agg(F.sum(count).alias("with_term"))
    num_examples = family_totals.agg(F.sum("in_family")).scalar()
    lift = count / col("in_family") * num_examples / col("with_term")
    weight = when(is_prior, log(count / num_examples)).otherwise(
        log1p(lift * (1 - SMOOTHING) / SMOOTHING)
    )
    term_stats = counts.join(family_totals, "role_family").join(term_totals, "term")
    return term_stats.select("term", "role_family", weight.alias("weight"))


def _predict(titles: DataFrame, counts: DataFrame) -> DataFrame:
    matches = lookup_join(
        _with_terms(titles.select("title")),
        _compute_term_weights(counts),
        "term",
        size=counts.count(),
    )
    scores = matches.groupBy("title", "role_family").agg(F.sum("weight").alias("score"))
    sorted_scores = sort_array(collect_list(struct("score", "role_family")), asc=False)
    ranked = scores.groupBy("title").agg(sorted_scores.alias("all"))
    best = col("all")[0]
    exp_sum = aggregate(
        "all.score", lit(0.0), lambda acc, score: acc + exp(score - best["score"])
    )
    return ranked.select(
        "title",
        best["role_family"].alias("predicted_family"),
        (1 / exp_sum).alias("confidence"),
    )


def _with_terms(titles: DataFrame) -> DataFrame:
    terms = array_distinct(
        concat("words", word_bigrams(col("words")), array(lit(_PRIOR_TERM)))
    )
    return (
        titles.withColumn("words", split_words("title"))
        .withColumn("term", explode(terms))
        .drop("words")
    )


def classify_role_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a role family for every stored posting using a model trained on ``role_labels``."""
    return classify_titles(
        read_table(spark, data_dir, "job_postings"),
        read_table(spark, data_dir, "role_labels"),
    )
