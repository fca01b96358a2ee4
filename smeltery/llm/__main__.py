"""Apply one corpus operator to a folder of Parquet tables: ``python -m smeltery.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from smeltery.llm import queries
from smeltery.session import build_session

QUERIES = (
    queries.quality_selection,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.near_vector_classes,
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.token_file_index,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m smeltery.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("source", help="the folder of Parquet tables")
        subparser.add_argument("output", help="the new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
