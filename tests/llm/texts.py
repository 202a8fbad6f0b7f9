"""Test helpers for generating synthetic text, building document DataFrames and collecting results."""

import random

from tests.rows import make_df

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_words(seed, size, vocab_size=5_000):
    """Return a list of ``size`` random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(size)]


def replace_words(words, positions, prefix="x"):
    """Return a copy of ``words`` with new words substituted at the given positions."""
    return [
        f"{prefix}n{index}" if index in positions else word
        for index, word in enumerate(words)
    ]


def documents(spark, texts):
    """Build a DataFrame from strings or word lists, using dict keys or list indices as ``doc_id``."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in pairs
    ]
    return make_df(spark, DOCS_SCHEMA, rows).coalesce(3)


def collect_by_doc_id(df, *columns):
    """Map each ``doc_id`` to a tuple of the given columns (default: all others). IDs must be unique."""
    rows = (df.select("doc_id", *columns) if columns else df).collect()
    result = {row[0]: tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result
