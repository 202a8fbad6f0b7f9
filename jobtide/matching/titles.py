"""Find near-duplicate titles within each company using an exact set-similarity join.

Two word sets have a Jaccard similarity of at least 0.8 if and only if they share at least four words
per word in their symmetric difference. To avoid an all-pairs comparison, titles are blocked on
signatures. Similar titles are guaranteed to share a signature, and only those candidates are compared:

* A short title has at most two words that its match lacks. Its signatures are its word set with up to
  two words removed, so every candidate is a true match regardless of word frequency.
* A long title would have too many such subsets. Its words are hash-partitioned into buckets of about
  nine, with enough buckets that similar titles differ by at most one word in some bucket (Deng, Li,
  Wen and Feng, VLDB 2015). Prefix filtering also requires them to share one of their rarest words
  (Chaudhuri, Ganti and Kaushik, ICDE 2006). A signature combines both conditions, so neither frequent
  words nor boilerplate alone produce a candidate.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_union,
    col,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from jobtide.functions.text import sorted_distinct_words
from jobtide.market.postings import read_cleaned
from jobtide.operators.cleaning import with_company
from jobtide.operators.joins import find_hot_keys, salted_join
from jobtide.sources.scratch import materialize

MIN_SIMILARITY = 0.8
CANDIDATES_PER_SHARD = 500

# Derived from MIN_SIMILARITY: a 15-word title can have three unshared words and match a 12-word
# title, and similar titles differ by at most two words per nine words of the longer title.
_SHARED_WORDS_PER_DIFFERENCE = 4
_MAX_SHORT_TITLE_WORDS = 14
_MIN_LONG_MATCH_WORDS = 12
_WORDS_PER_PART = 9


def find_similar_titles(
    cleaned: DataFrame, candidates_per_shard: int = CANDIDATES_PER_SHARD
) -> DataFrame:
    """Return all pairs of lowercased titles within a company whose Jaccard similarity is at least 0.8."""
    titles = assign_title_ids(cleaned)
    a, b = (
        titles.select(col("number").alias(f"number_{side}"), struct("*").alias(side))
        for side in "ab"
    )
    pairs = (
        generate_candidate_pairs(titles, candidates_per_shard)
        .join(a, "number_a")
        .join(b, "number_b")
    )
    similarity = F.size(array_intersect("a.words", "b.words")) / F.size(
        array_union("a.words", "b.words")
    )
    return pairs.filter(
        (col("a.company") == col("b.company")) & (similarity >= MIN_SIMILARITY)
    ).select(
        "a.company",
        least("a.title", "b.title").alias("title_a"),
        greatest("a.title", "b.title").alias("title_b"),
        similarity.alias("similarity"),
    )


def assign_title_ids(cleaned: DataFrame) -> DataFrame:
    """Split each company's distinct titles into ``words`` and add a surrogate key, ``number``, for use in shuffles."""
    distinct = (
        with_company(cleaned)
        .select("company", lower("title").alias("title"))
        .distinct()
    )
    tokenized = distinct.withColumns(
        {
            "number": monotonically_increasing_id(),
            "words": sorted_distinct_words("title"),
        }
    )
    hashes = transform("words", lambda word: xxhash64(word))
    return materialize(
        tokenized.withColumns({"size": F.size("words"), "hashes": hashes}), "titles"
    )


def generate_candidate_pairs(
    titles: DataFrame, candidates_per_shard: int = CANDIDATES_PER_SHARD
) -> DataFrame:
    """Join probe signatures to index signatures and return the distinct ``(number_a, number_b)`` pairs."""
    probe, index = (
        short.union(long)
        for short, long in zip(
            _build_short_title_signatures(titles), _build_long_title_signatures(titles)
        )
    )
    hot_keys = find_hot_keys(
        index.groupBy("signature").count(), ["signature"], "count", candidates_per_shard
    )
    matches = salted_join(
        probe, index.withColumnRenamed("number", "partner"), hot_keys, "number"
    )
    pairs = matches.select(
        least("number", "partner"), greatest("number", "partner")
    ).toDF("number_a", "number_b")
    return pairs.filter("number_a < number_b").distinct()


def _build_short_title_signatures(titles: DataFrame) -> list[DataFrame]:
    """Build probe and index signatures that encode the shared words and the shorter title's unshared word count."""
    size = col("size")

    def build_signatures(
        num_removed: int, num_differences: int, only_in_shorter: int
    ) -> Column:
        has_min_overlap = (
            size - num_removed >= _SHARED_WORDS_PER_DIFFERENCE * num_differences
        )
        tagged = transform(
            _hash_word_subsets(num_removed),
            lambda subset: xxhash64(subset, lit(only_in_shorter)),
        )
        return when(has_min_overlap, tagged).otherwise(array())

    # Possible unshared word counts, as (only in the longer title, only in the shorter title).
    cases = [(0, 0), (1, 0), (1, 1), (2, 0), (2, 1)]
    as_longer = concat(
        *(
            build_signatures(n_longer, n_longer + n_shorter, n_shorter)
            for n_longer, n_shorter in cases
        )
    )
    as_shorter = concat(
        *(build_signatures(n_shorter, 2 * n_shorter, n_shorter) for n_shorter in (0, 1))
    )
    return [
        _compute_signatures(
            titles.filter(size.between(1, _MAX_SHORT_TITLE_WORDS)), subsets
        )
        for subsets in (as_longer, as_shorter)
    ]


def _build_long_title_signatures(titles: DataFrame) -> list[DataFrame]:
    """Build probe and index signatures for each bucket count required by a title or a longer match.

    Two titles only match on a bucket count that is the minimum for at least one of them.
    """
    size = col("size")
    max_match_size = size + floor(size / _SHARED_WORDS_PER_DIFFERENCE)
    length_bounds = greatest(size, lit(_MAX_SHORT_TITLE_WORDS + 1)), max_match_size
    min_buckets, max_buckets = (
        floor(length / _WORDS_PER_PART) + 1 for length in length_bounds
    )
    buckets = (
        _select_rarest_words(titles.filter(size >= _MIN_LONG_MATCH_WORDS))
        .withColumn("parts", explode(sequence(min_buckets, max_buckets)))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn(
            "hashes",
            F.filter(
                "hashes", lambda word_hash: pmod(word_hash, col("parts")) == col("part")
            ),
        )
    )
    uses_min_buckets = col("parts") == min_buckets
    tag_columns = ("word", "parts", "part", "offered_as_own")
    probe = buckets.withColumn(
        "offered_as_own", explode(array_distinct(array(lit(True), ~uses_min_buckets)))
    )
    return [
        _compute_signatures(
            probe, concat(_hash_word_subsets(0), _hash_word_subsets(1)), *tag_columns
        ),
        _compute_signatures(
            buckets.withColumn("offered_as_own", uses_min_buckets),
            _hash_word_subsets(0),
            *tag_columns,
        ),
    ]


def _select_rarest_words(titles: DataFrame) -> DataFrame:
    """Select each title's least frequent words within its company for prefix filtering.

    The prefix has one more word than a match can lack. Words that occur in only one title are then dropped.
    """
    join_keys = ["word", "company"]
    title_words = titles.select(
        "number", "company", "size", explode("hashes").alias("word")
    )
    word_counts = title_words.groupBy(*join_keys).count()
    frequency_window = Window.partitionBy("number").orderBy("count", "word")
    max_missing = floor(col("size") / (_SHARED_WORDS_PER_DIFFERENCE + 1))
    prefix_words = (
        salted_join(
            title_words,
            word_counts,
            find_hot_keys(word_counts, join_keys, "count"),
            "number",
        )
        .withColumn("rarer_words", row_number().over(frequency_window) - 1)
        .filter((col("rarer_words") <= max_missing) & (col("count") > 1))
    )
    return materialize(
        prefix_words.join(titles.select("number", "hashes"), "number"), "rare-words"
    )


def _compute_signatures(
    titles: DataFrame, subsets: Column, *tag_columns: str
) -> DataFrame:
    set_hash = aggregate(
        "hashes", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    exploded = titles.withColumn("whole", set_hash).withColumn(
        "subset", explode(subsets)
    )
    return exploded.select(
        "number", xxhash64("company", "subset", *tag_columns).alias("signature")
    )


def _hash_word_subsets(num_removed: int) -> Column:
    """Hash every subset with ``num_removed`` (0, 1 or 2) words removed, by XORing them out of the full set's hash."""

    def xor_with_subsequent(word_hash: Column, index: Column) -> Column:
        return transform(
            F.slice("hashes", index + 2, col("size")),
            lambda other: word_hash.bitwiseXOR(other),
        )

    if num_removed == 0:
        return array("whole")
    removed_hashes = (
        col("hashes")
        if num_removed == 1
        else flatten(transform("hashes", xor_with_subsequent))
    )
    return transform(
        removed_hashes, lambda removed_hash: col("whole").bitwiseXOR(removed_hash)
    )


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate pairs of stored titles within each company."""
    return find_similar_titles(read_cleaned(spark, data_dir))
