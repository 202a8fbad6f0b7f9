"""Parse comma-separated locations, whose parts are ordered from most to least specific."""

from pyspark.sql import Column
from pyspark.sql.functions import instr, substr, substring_index, when

from jobtide.defaults import COUNTRY_PREFIX, PROVINCE_PREFIX
from jobtide.functions.text import starts_with_ignore_case, stripped


def extract_city(location: Column | str) -> Column:
    """Return the stripped text before the first comma."""
    return stripped(substring_index(location, ",", 1))


def extract_province(location: Column | str) -> Column:
    """Return the stripped text after the first comma, including later commas, or '' if there is no comma."""
    comma_pos = instr(location, ",")
    return stripped(when(comma_pos > 0, substr(location, comma_pos + 1)))


def classify_geo_level(
    city: Column,
    province: Column,
    country_prefix: str = COUNTRY_PREFIX,
    province_prefix: str = PROVINCE_PREFIX,
) -> Column:
    """Classify a location's reporting level as ``province``, ``country`` or ``city``."""
    return (
        when(starts_with_ignore_case(province, province_prefix), "province")
        .when(starts_with_ignore_case(city, country_prefix), "country")
        .otherwise("city")
    )
