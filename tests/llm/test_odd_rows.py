"""Test every operator and pipeline stage on nulls, blanks, very long text, duplicates, column name conflicts and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

import corpus_pipeline
from jobtide.llm.corpus import TABLES, read_corpus_table
from jobtide.llm.decontamination import flag_contaminated
from jobtide.llm.exact_dedup import find_exact_duplicates
from jobtide.llm.near_dedup import find_near_duplicates
from jobtide.llm.quality import resample
from jobtide.llm.substring_dedup import remove_repeated_words
from jobtide.llm.suffix_dedup import remove_repeated_bytes
from jobtide.llm.token_counts import TOKENIZER, count_tokens
from jobtide.llm.tokenizer_files import resolve_tokenizer_path
from jobtide.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.texts import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    generate_words,
    replace_words,
)
from tests.rows import make_arrow_table, make_df

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
LONG_TEXT = "the " * 300_000 + PASSAGE
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "tie"),
    (4, "tie"),
    (5, "tie"),
    (5, "a"),
    (5, None),
    (6, LONG_TEXT),
    (None, "x"),
]
CONFLICTING_COLUMNS = "count digest shard kept keep_id spans home bucket component_id start length block row toxic a.b".split()

CASES = {
    "exact dedup": (
        lambda docs, read_table: find_exact_duplicates(docs).select(
            "doc_id", "keep_id", "group_size"
        ),
        [(2, 2), (2, 2), (3, 1), (5, 2), (5, 2), (6, 1)],
    ),
    "substring dedup": (
        lambda docs, read_table: remove_repeated_words(docs).select(
            "doc_id", "n_words", "kept_text"
        ),
        [(0, "")] * 3 + [(1, "tie")] * 2 + [(300_012, f"the {PASSAGE}")],
    ),
    "suffix dedup": (
        lambda docs, read_table: remove_repeated_bytes(docs).select(
            "doc_id", "n_bytes", "n_removed"
        ),
        [(size, 0) for size in (0, 0, 2, 3, 3, len(LONG_TEXT))],
    ),
    "near dedup": (
        lambda docs, read_table: find_near_duplicates(docs).select(
            "doc_id", "n_shingles", "component_id"
        ),
        [(0, 1), (0, 2), (0, 3), (1, 4), (1, 4), (13, 6)],
    ),
    "decontamination": (
        lambda docs, read_table: flag_contaminated(
            docs, read_table("benchmark")
        ).select("doc_id", "matched_words"),
        [(0,)] * 5 + [(12,)],
    ),
    "resampling": (
        lambda docs, read_table: resample(docs, docs.limit(0)).select(
            "doc_id", F.round("log_weight", 6), "kept"
        ),
        [(0.0, True)] * 6,
    ),
    "token counts": (
        lambda docs, read_table: count_tokens(
            docs, resolve_tokenizer_path(TOKENIZER)
        ).select("doc_id", "n_tokens"),
        [(0,), (0,), (2,), (1,), (1,), (300_012,)],
    ),
    "toxicity": (
        lambda docs, read_table: score_toxicity(
            docs, train_toxicity(docs, read_table("labels"))
        ).select("doc_id", col("score") == 0, F.size("offending")),
        [(True, 0)] * 3 + [(False, 0)] * 3,
    ),
}
EXPECTED_RETAINED_IDS = {
    "quality": [1, 2, 3, 4, 5, 6],
    "exact_dedup": [2, 3, 5, 6],
    "near_dedup": [1, 2, 3, 4, 6],
    "decontamination": [1, 2, 3, 4, 5],
}


def write_corpus(output_dir, **rows_by_table):
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def rows(request):
    return request.param


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, rows):
    """Futures for each operator and stage. Jobs this small spend most of their time waiting, so they run concurrently."""
    labels = [
        (1, 1, 1),
        (2, None, None),
        (4, 0, 0),
        (4, 0, 0),
        (None, 1, 1),
        (99, 1, 1),
    ]
    benchmark = [(None, PASSAGE), (1, None), (2, "")]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        labels=rows and labels,
        benchmark=rows and benchmark,
    )
    docs = (
        make_df(spark, DOCS_SCHEMA, rows)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
    )

    def run_operator(operator):
        return collect_by_doc_id(
            operator(docs, lambda name: read_corpus_table(spark, data_dir, name))
        )

    def run_stage(stage):
        return stage(spark, docs, data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        stage_futures = {
            ("stage", name): pool.submit(run_stage, stage)
            for name, stage in corpus_pipeline.STAGES
        }
        yield stage_futures | {
            name: pool.submit(run_operator, operator)
            for name, (operator, _) in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_operator_returns_one_expected_row_per_doc_id(name, rows, results):
    assert results[name].result() == dict(enumerate(rows and CASES[name][1], 1))


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_filter_stage_leaves_retained_rows_unchanged(name, rows, results):
    texts = {1: None, 2: "", 3: " \n", 4: "tie", 5: "tie", 6: LONG_TEXT}
    expected = [
        (doc_id, texts[doc_id], *["clash"] * len(CONFLICTING_COLUMNS))
        for doc_id in rows and EXPECTED_RETAINED_IDS[name]
    ]
    assert sorted(results["stage", name].result()) == expected


def test_packing_appends_eos_token_even_to_empty_text(rows, results):
    long_text_chunks = [
        (6, start, min(4096, 300_013 - start)) for start in range(0, 300_013, 4096)
    ]
    chunks = sorted(chunk[:3] for chunk in results["stage", "packing"].result())
    assert chunks == (
        rows
        and [(1, 0, 1), (2, 0, 1), (3, 0, 1), (4, 0, 2), (5, 0, 2), *long_text_chunks]
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [generate_words(n, 200, 300) for n in range(60)]
    benchmark_item = generate_words(99, 30, 300)
    # The low-quality texts are synthetic test data.
    low_quality_texts = [
        [f"{word}###" for word in generate_words(100 + n, 200, 300)] for n in range(10)
    ]
    injected_texts = [
        clean_texts[0],
        replace_words(clean_texts[1], [50, 100, 150]),
        generate_words(98, 100, 300) + replace_words(benchmark_item, [15]),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, " ".join(words))
            for n, words in enumerate(clean_texts + injected_texts + low_quality_texts)
        ],
        labels=[(n, 1, 0) for n in range(0, 60, 2)],
        benchmark=[(0, " ".join(benchmark_item))],
    )
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, data_dir).collect()
    } == set(range(1, 61))
