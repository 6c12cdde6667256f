"""Apply a corpus operator to the tables of a data folder, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from spendtrace.llm import queries
from spendtrace.session import build_session

QUERIES = (
    queries.packed_pieces,
    queries.exact_copies,
    queries.byte_pair_round_trip,
    queries.near_copies,
    queries.secret_findings,
    queries.document_languages,
    queries.document_quality,
    queries.personal_data_findings,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m spendtrace.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
