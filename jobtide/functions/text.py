"""Trimming, tokenization and whole-word search.

Spark's built-in ``trim`` only removes spaces, so both trimming functions list their characters explicitly.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rlike,
    size,
    sort_array,
    zip_with,
)

CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))
# The 29 characters removed by str.strip, from tab to the ideographic space (U+3000).
UNICODE_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
WORD_CHARACTERS = r"\p{L}\p{N}_"


def trimmed(text: Column | str) -> Column:
    """Trim U+0000-0020 from both ends for the loader. Null becomes '', and no-break spaces are preserved."""
    return btrim(coalesce(text, lit("")), lit(CONTROLS_AND_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether ``trimmed`` would return an empty string, without the cost of trimming."""
    return ~rlike(coalesce(text, lit("")), lit(r"[^\x00-\x20]"))


def stripped(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends for reports. Null becomes ''."""
    return btrim(coalesce(text, lit("")), lit(UNICODE_WHITE_SPACE))


def folded(text: Column | str) -> Column:
    """Strip and lowercase text for case-insensitive comparison."""
    return lower(stripped(text))


def blank_to_null(text: Column | str) -> Column:
    """Replace '' with null so that counts and sketches skip the value."""
    return nullif(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of Unicode letters and digits, preserving order."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def sorted_distinct_words(text: Column | str) -> Column:
    """Return the sorted distinct words, so that comparisons ignore word order and repetition."""
    return sort_array(array_distinct(split_words(text)))


def word_bigrams(words: Column) -> Column:
    """Return each pair of consecutive words in an array, joined by a space."""
    num_bigrams = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )


def starts_with_ignore_case(text: Column, prefix: str) -> Column:
    """Check whether the text starts with the literal prefix, ignoring case. Return false for null."""
    return coalesce(text.rlike(f"(?iu)^{re.escape(prefix)}"), lit(False))


def has_whole_word(text: Column, terms: Iterable[str]) -> Column:
    """Check whether any literal term occurs with no adjacent letter, digit or underscore, ignoring case."""
    alternatives = "|".join(re.escape(term) for term in terms if term)
    if not alternatives:
        return lit(False)
    pattern = f"(?:^|[^{WORD_CHARACTERS}])(?iu:{alternatives})(?![{WORD_CHARACTERS}])"
    return coalesce(text.rlike(pattern), lit(False))
