"""Run one corpus operator on a folder of Parquet tables, and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from showledger.llm import queries
from showledger.session import get_session
from showledger.sources.scratch import cleanup_scratch

OPERATORS = (
    queries.near_duplicates,
    queries.contaminated_documents,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.nearest_embeddings,
    queries.url_verdicts,
    queries.main_texts,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator in the active Spark session, starting one if needed."""
    parser = argparse.ArgumentParser(prog="showledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for operator in OPERATORS:
        help_text = inspect.getdoc(operator).replace("%", "%%")
        subparser = subparsers.add_parser(operator.__name__, help=help_text)
        subparser.set_defaults(operator=operator)
        subparser.add_argument(
            "--data", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)

    spark = get_session(f"showledger {args.operator.__name__}")
    try:
        args.operator(spark, args.data).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
