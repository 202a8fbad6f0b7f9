"""Deterministic train/test split that holds out labelled adverts for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

HOLDOUT_MODULUS = 5


def assign_train_test_split() -> Column:
    """Return ``test`` if ``ad_id`` is divisible by five, else ``train``. Assignments are stable as the data grows."""
    return when(col("ad_id") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
