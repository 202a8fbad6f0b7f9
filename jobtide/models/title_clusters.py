"""Unsupervised clustering of the long tail of job titles by word similarity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size

from jobtide.functions.text import folded, sorted_distinct_words
from jobtide.sources.scratch import cached, materialize
from jobtide.sources.tables import read_table

NUM_FEATURES = 1 << 12


def cluster_titles(
    postings: DataFrame, clusters: int = 15, iterations: int = 10, seed: int = 1
) -> DataFrame:
    """Return each distinct lower-cased title that contains words, with its posting count and ``cluster_id``.

    K-means runs on the distinct titles, each encoded as a normalised binary bag-of-words vector.
    Common and rare titles therefore have equal weight, and word order does not matter.
    """
    title_counts = postings.groupBy(folded("title").alias("title")).agg(
        count("*").alias("postings")
    )
    titles = materialize(
        title_counts.withColumn("words", sorted_distinct_words("title")), "titles"
    ).filter(size("words") > 0)
    binary_vectors = HashingTF(
        inputCol="words", outputCol="present", numFeatures=NUM_FEATURES, binary=True
    ).transform(titles)
    vectors = Normalizer(inputCol="present", outputCol="features").transform(
        binary_vectors
    )

    with cached(vectors.groupBy("features").count()) as points:
        # K-means needs at least two clusters, and no more than there are distinct points.
        k = min(clusters, points.count())
        if k < 2:
            predictions = vectors.withColumn("prediction", lit(0))
        else:
            predictions = (
                KMeans(k=k, maxIter=iterations, seed=seed, weightCol="count")
                .fit(points)
                .transform(vectors)
            )
    return predictions.select(
        "title", "postings", col("prediction").cast("bigint").alias("cluster_id")
    )


def cluster_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored titles into up to 15 clusters."""
    return cluster_titles(read_table(spark, data_dir, "job_postings"))
