"""The cleaned view of the postings, used as the input to every report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobtide.defaults import COUNTRY_PREFIX, PROVINCE_PREFIX
from jobtide.functions.dates import month_of
from jobtide.functions.places import extract_city, classify_geo_level, extract_province
from jobtide.functions.text import stripped


def clean_postings(
    postings: DataFrame,
    country_prefix: str = COUNTRY_PREFIX,
    province_prefix: str = PROVINCE_PREFIX,
) -> DataFrame:
    """Trim text columns, cast dates, and derive ``city``, ``province``, ``geo_level`` and ``month``.

    This is a single lazy projection, so a report reads and computes only the columns that it uses.
    """
    return (
        postings.select(
            "source",
            "ad_id",
            *(stripped(name).alias(name) for name in ("title", "company", "location")),
            "url",
            col("posted_at").try_cast("date"),
            col("created_at").try_cast("timestamp_ntz"),
            extract_city("location").alias("city"),
            extract_province("location").alias("province"),
        )
        .withColumn(
            "geo_level",
            classify_geo_level(
                col("city"), col("province"), country_prefix, province_prefix
            ),
        )
        .withColumn("month", month_of("posted_at"))
    )


def filter_city_postings(cleaned: DataFrame) -> DataFrame:
    """Return city-level postings with a non-blank city."""
    return cleaned.filter((col("geo_level") == "city") & (col("city") != ""))


def with_company(cleaned: DataFrame) -> DataFrame:
    """Return postings with a non-blank company."""
    return cleaned.filter(col("company") != "")


def filter_dated_postings(cleaned: DataFrame) -> DataFrame:
    """Return postings with a publication date."""
    return cleaned.filter(col("posted_at").isNotNull())
