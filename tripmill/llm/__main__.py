"""Command-line interface for the corpus queries."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from tripmill.llm import queries
from tripmill.scratch import scratch_scope
from tripmill.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.document_languages,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.benchmark_leaks,
    queries.document_licenses,
    queries.secret_spans,
    queries.source_mix,
    queries.packed_tokens,
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tripmill.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("dataset", help="folder of the corpus tables")
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(query=query)
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Write a query's full result to Parquet and clean up its scratch data."""
    with scratch_scope(spark):
        args.query(spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    with build_session() as session:
        run(session, arguments)
