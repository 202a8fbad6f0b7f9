"""``python -m jobtide.llm``: run one corpus query on a directory of tables and write the result."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from jobtide.llm.decontamination import benchmark_contamination
from jobtide.llm.exact_dedup import exact_copy_groups
from jobtide.llm.near_dedup import near_duplicate_components
from jobtide.llm.packing import packed_pieces
from jobtide.llm.quality import quality_selection
from jobtide.llm.substring_dedup import repeated_word_removal
from jobtide.llm.suffix_dedup import repeated_byte_removal
from jobtide.llm.token_counts import document_token_counts
from jobtide.llm.toxicity import toxicity_scores
from jobtide.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        quality_selection,
        toxicity_scores,
        exact_copy_groups,
        near_duplicate_components,
        repeated_word_removal,
        repeated_byte_removal,
        benchmark_contamination,
        document_token_counts,
        packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv``."""
    query_help = "\n".join(
        f"{name:28}{query.__doc__}" for name, query in QUERIES.items()
    )
    parser = ArgumentParser(
        "python -m jobtide.llm",
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=list(QUERIES),
        metavar="query",
        help="one of those listed below",
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet and, if needed, labels and benchmark",
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
