"""Apply a corpus operator to the tables in a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from poolsight.llm import queries
from poolsight.session import build_session

Query = Callable[[SparkSession, str], DataFrame]

QUERIES = (
    queries.quality_scores,
    queries.exact_copy_groups,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.piece_encodings,
    queries.document_token_counts,
    queries.shard_assignments,
)


def parse_args(
    query: Query | None = None, argv: Sequence[str] | None = None
) -> argparse.Namespace:
    """Parse the input and output directories, plus a query subcommand unless `query` is given."""
    parser = argparse.ArgumentParser(description=query.__doc__ if query else __doc__)
    if query:
        parser.set_defaults(query=query)
    else:
        subparsers = parser.add_subparsers(required=True, metavar="query")
        for query_func in QUERIES:
            help_text = query_func.__doc__.splitlines()[0]
            subparsers.add_parser(query_func.__name__, help=help_text).set_defaults(
                query=query_func
            )
    parser.add_argument(
        "data_dir", help="folder with documents, labels, benchmark and pages"
    )
    parser.add_argument("output", help="new folder for the result")
    return parser.parse_args(argv)


def main(query: Query | None = None) -> None:
    """Run the CLI in its own Spark session."""
    args = parse_args(query)
    with build_session() as spark:
        args.query(spark, args.data_dir).write.parquet(args.output)
