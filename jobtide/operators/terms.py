"""Tag text with labels from a vocabulary, such as regions or skills.

A term matches literally and case-insensitively when not adjacent to a letter, digit or underscore.
To avoid running one regular expression per term, word boundary markers are inserted into both text
and terms: ``C++/SQL`` becomes ``<c>+<>+<>/<sql>``. Matching is then a plain substring test.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from jobtide.functions.text import WORD_CHARACTERS
from jobtide.operators.joins import find_hot_keys, salted_join
from jobtide.operators.projection import with_computed_once

MAX_INLINE_TERMS = 256


class Vocabulary:
    """A table of ``(label, term)`` rows, prepared for matching against text.

    Up to ``max_inline_terms`` terms are inlined into the query as literals, so tagging requires no shuffle.
    A larger vocabulary stays a DataFrame and is joined to the words of the text.
    """

    def __init__(
        self, terms: DataFrame, label: str, max_inline_terms: int = MAX_INLINE_TERMS
    ):
        self._terms = terms.filter(col("term") != "").select(
            col(label).alias("label"),
            _mark_boundaries("term").alias("marked_term"),
            "term",
        )
        head = self._terms.take(max_inline_terms + 1)
        self._inline = head if len(head) <= max_inline_terms else None

    def tag(self, df: DataFrame, text_column: str, output: str) -> DataFrame:
        """Add an ``output`` column with the sorted, distinct labels whose terms occur in ``text_column``."""
        tagged = (
            self._tag_by_join(df, text_column)
            if self._inline is None
            else self._tag_inline(df, text_column)
        )
        return tagged.select(*df.columns, col("_labels").alias(output))

    def _tag_inline(self, df: DataFrame, text_column: str) -> DataFrame:
        label_terms = sorted({(row.label, row.marked_term) for row in self._inline})
        marked_text = col("_marked")
        matched_labels = array(
            *(when(marked_text.contains(term), label) for label, term in label_terms)
        ).cast("array<string>")
        with_boundaries = with_computed_once(
            df, "_marked", _mark_boundaries(text_column)
        )
        return with_boundaries.withColumn(
            "_labels", array_compact(array_distinct(matched_labels))
        )

    def _tag_by_join(self, df: DataFrame, text_column: str) -> DataFrame:
        """Tag rows using each term's first word as the join key.

        That word is a whole word in every text the term matches. Terms with no words join on ''.
        """
        text_counts = df.groupBy(text_column).agg(count("*").alias("_rows"))
        terms = self._terms.withColumn(
            "anchor", coalesce(get(_extract_lowercase_words("term"), 0), lit(""))
        )
        fallback_keys = [] if terms.filter(col("anchor") == "").isEmpty() else [lit("")]
        join_keys = array_union(
            _extract_lowercase_words(text_column), array(*fallback_keys)
        )
        marked_texts = text_counts.select(
            col(text_column).alias("text"),
            _mark_boundaries(text_column).alias("marked"),
            join_keys.alias("all"),
        )
        text_tokens = marked_texts.select(
            "text", "marked", explode("all").alias("anchor")
        )
        labels = (
            salted_join(
                text_tokens,
                terms,
                find_hot_keys(
                    text_tokens.groupBy("anchor").count(), ["anchor"], "count"
                ),
                "text",
            )
            .filter(col("marked").contains(col("marked_term")))
            .groupBy(col("text").alias(text_column))
            .agg(sort_array(collect_set("label")).alias("_labels"))
        )
        joined = salted_join(
            df,
            labels,
            find_hot_keys(text_counts, [text_column], "_rows"),
            struct(*df.columns),
            "left",
        )
        return joined.withColumn(
            "_labels", coalesce("_labels", array().cast("array<string>"))
        )


def _mark_boundaries(text_column: str) -> Column:
    """Lower-case the text and insert ``<`` wherever a match may start and ``>`` wherever one may end."""
    delimited = regexp_replace(text_column, f"[^{WORD_CHARACTERS}]", ">$0<")
    return lower(concat(lit("<"), delimited, lit(">")))


def _extract_lowercase_words(text_column: str) -> Column:
    return transform(
        regexp_extract_all(text_column, lit(f"[{WORD_CHARACTERS}]+"), 0),
        lambda word: lower(word),
    )
