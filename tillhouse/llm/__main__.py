"""Write a built-in report as Parquet: ``python -m tillhouse.llm REPORT CORPUS OUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

REPORTS = (
    queries.page_texts,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.toxicity_scores,
    queries.piece_encodings,
    queries.personal_data,
    queries.language_model_scores,
    queries.simhash_components,
    queries.quality_verdicts,
    queries.deduplicated_lines,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line. Fails if the output directory exists."""
    parser = argparse.ArgumentParser(prog="python -m tillhouse.llm")
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "corpus", help="the folder that holds the corpus's Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
