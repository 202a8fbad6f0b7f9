"""Date and time expressions. All times are timezone-naive, so the session time zone has no effect."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    hour,
    lit,
    make_dt_interval,
    month,
    timestamp_add,
    to_date,
    unix_micros,
    year,
)

from jobtide.defaults import MISSING_DATE_LABEL


def moment(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_ntz(timestamp_col: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp_col), moment(datetime(1970, 1, 1))
    )


def month_of(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, preserving nulls."""
    return date_format(date_col, "yyyy-MM")


def month_or_undated(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, using ``MISSING_DATE_LABEL`` for nulls."""
    return coalesce(month_of(date_col), lit(MISSING_DATE_LABEL))


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, so that subtraction gives a difference in calendar months."""
    return year(date_col) * 12 + month(date_col)


def truncate_to_hour(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift it during a daylight-saving gap."""
    return to_date(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp_col)
    )


def window_start_date(as_of: datetime, days: int) -> date:
    """Return the earliest date whose midnight is at most ``days`` days before ``as_of``."""
    cutoff = as_of - timedelta(days=days)
    return (
        cutoff.date()
        if cutoff.time() == time.min
        else cutoff.date() + timedelta(days=1)
    )


def posted_within(as_of: datetime, days: int) -> Column:
    """Check whether ``posted_at`` is in the trailing window. Future dates are included."""
    return col("posted_at") >= lit(window_start_date(as_of, days))


def effective_day() -> Column:
    """Return a posting's effective date for trends: its publication date, falling back to its load date."""
    return coalesce("posted_at", to_date("created_at"))


def effective_within(as_of: datetime, days: int) -> Column:
    """Check whether the publication date, falling back to the load time, is in the trailing window.

    Uses plain comparisons because a ``coalesce`` would prevent predicate pushdown to the Parquet scan.
    """
    loaded_within = col("created_at") >= moment(as_of - timedelta(days=days))
    return posted_within(as_of, days) | (col("posted_at").isNull() & loaded_within)
