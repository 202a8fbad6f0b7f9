"""Strict parsing of raw text: advert ids, publication dates and CSV records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)

_PADDED_INTEGER = r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"

# ISO-8601 with a mandatory offset of at most 18 hours. Seconds and fractional seconds are optional.
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{0,9})?)?"
_OFFSET = r"(?:[Zz]|[+-](?:(?:0[0-9]|1[0-7])(?::[0-5][0-9]){0,2}|18(?::00){0,2}))"
_OFFSET_DATE_TIME = rf"^{_DATE}[Tt]{_TIME}{_OFFSET}\z"

# One field and its trailing comma. Possessive quantifiers avoid a regex stack overflow on long fields.
_CSV_FIELD = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'


def parse_ad_id(text: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a bigint; return null if invalid or out of range."""
    return when(text.rlike(_PADDED_INTEGER), text.try_cast("bigint"))


def written_date(text: Column) -> Column:
    """Extract the local date from an ISO-8601 date-time with offset; return null for invalid input.

    No time zone conversion is applied: ``2024-03-01T00:30:00+02:00`` gives 1 March.
    """
    return when(text.rlike(_OFFSET_DATE_TIME), substring(text, 1, 10).try_cast("date"))


def split_csv_record(record: Column | str) -> Column:
    """Split a CSV record into fields, removing enclosing quotes. Read the fields with ``get_csv_field``.

    Unlike ``from_csv``, this distinguishes missing trailing fields from empty ones.
    """
    return regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD), 1)


def get_csv_field(fields: Column | str, index: int) -> Column:
    """Return the field at ``index`` with doubled quotes unescaped, or null if it is empty or missing."""
    return nullif(replace(get(fields, index), lit('""'), lit('"')), lit(""))
