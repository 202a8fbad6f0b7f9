"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output, and all but the last return a subset of the input
rows with the same schema. Rows with a null ``doc_id`` are dropped, and duplicate ids resolve to the
row with the maximum text value. Null text is treated as empty, and empty input gives empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm.corpus import deduplicate_by_id, read_corpus_table, stored, exclude_ids
from jobtide.llm.decontamination import find_overlaps
from jobtide.llm.exact_dedup import find_exact_duplicates
from jobtide.llm.near_dedup import find_near_duplicates
from jobtide.llm.packing import build_packing_plan
from jobtide.llm.quality import select_target_corpus, resample
from jobtide.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target distribution."""
    target = select_target_corpus(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _drop_rejected(docs, resample(docs, target).filter("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the highest id."""
    return _drop_rejected(docs, find_exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return _drop_rejected(docs, find_near_duplicates(docs).filter("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return _drop_rejected(
        docs, find_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4,096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return exclude_ids(
        deduplicate_by_id(docs), stored(rejected.select("doc_id"), "rejected")
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
