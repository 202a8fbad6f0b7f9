"""Predict from an advert's first search hit whether it will stay listed, a sign of a hard-to-fill role."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    floor,
    lit,
    log2,
    lower,
    to_date,
    when,
)

from jobtide.functions.text import split_words
from jobtide.models.holdout import assign_train_test_split
from jobtide.operators.dedup import keep_first
from jobtide.operators.validation import get_valid_records
from jobtide.schemas import HIT_KEY
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_table

LONG_LISTING_DAYS = 14
NUM_FEATURES = 1 << 13


def listing_outcomes(
    hits: DataFrame, threshold_days: int = LONG_LISTING_DAYS
) -> DataFrame:
    """Return each advert's first valid hit with its ``long_listed`` label and ``split``.

    The label is true if the advert was seen again at least ``threshold_days`` later. Adverts already listed
    when the feed began, or first seen too close to its end, are censored: their label is null and
    their split is ``open``.
    """
    valid_hits = get_valid_records(hits).select(
        "ad_id", "fetched_at", *HIT_KEY, "query", "title", "posted_at"
    )
    last_day = F.max(to_date("fetched_at")).alias("last_day")
    first_hits = keep_first(valid_hits, ["ad_id"], ["fetched_at", *HIT_KEY], last_day)
    adverts = materialize(
        first_hits.withColumn("first_day", to_date("fetched_at")).drop(*HIT_KEY),
        "adverts",
    )
    feed_start, feed_end = map(
        lit, adverts.agg(F.min("first_day"), F.max("last_day")).first()
    )

    is_observable = (col("first_day") > feed_start) & (
        datediff(feed_end, "first_day") >= threshold_days
    )
    return adverts.withColumns(
        {
            "split": when(is_observable, assign_train_test_split()).otherwise("open"),
            "long_listed": when(
                is_observable, datediff("last_day", "first_day") >= threshold_days
            ),
        }
    )


def score_listings(
    hits: DataFrame, threshold_days: int = LONG_LISTING_DAYS
) -> DataFrame:
    """Predict each advert's ``probability`` of a long listing using logistic regression on its first hit.

    Falls back to the smoothed base rate unless the training set contains both classes.
    """
    adverts = _with_features(listing_outcomes(hits, threshold_days))
    training = adverts.filter(col("split") == "train")
    num_examples, num_positives = training.agg(
        count("*"), count_if("long_listed")
    ).first()
    probability = lit((num_positives + 1) / (num_examples + 2))
    if 0 < num_positives < num_examples:
        # Unscaled features and an L2 penalty of fixed total weight limit overfitting to rare words.
        estimator = LogisticRegression(
            maxIter=25, tol=1e-4, regParam=2 / num_examples, standardization=False
        )
        model = estimator.fit(
            training.withColumn("label", col("long_listed").cast("double"))
        )
        adverts = model.transform(adverts)
        probability = vector_to_array(col("probability"))[1]
    return adverts.select(
        "ad_id", "split", "long_listed", probability.alias("probability")
    )


def _with_features(adverts: DataFrame) -> DataFrame:
    """Add hashed ``features`` from the title words, the search query and the advert's log-scale age bucket."""
    age_bucket = floor(log2(datediff("first_day", "posted_at") + 1))
    context_terms = array(
        concat_ws("=", lit("term"), "query"), concat_ws("=", lit("age"), age_bucket)
    )
    terms = adverts.withColumn(
        "terms", concat(split_words(lower("title")), context_terms)
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(terms)


def predict_long_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each advert in the feed is still listed after two weeks."""
    return score_listings(read_table(spark, data_dir, "search_hits"))
