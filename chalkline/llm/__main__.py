"""Run a predefined corpus query on a directory of tables, and save or preview the result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from chalkline.llm import queries
from chalkline.session import build_session

QUERIES = (
    queries.quality_rules,
    queries.quality_scores,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.text_likelihoods,
    queries.token_digests,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="chalkline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--save", help="new folder for the whole result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(f"chalkline {args.name}"), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
