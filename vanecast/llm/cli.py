"""The command line of the corpus operators: run one over a folder of tables and write its result."""

import argparse
from collections.abc import Sequence

from vanecast.llm import plans
from vanecast.runtime import build_session

COMMANDS = {
    "near-copies": plans.simhash_components,
    "repeated-passages": plans.repeated_passages,
    "benchmark-leaks": plans.benchmark_leaks,
    "toxicity": plans.toxicity_scores,
    "languages": plans.document_languages,
    "url-verdicts": plans.url_verdicts,
    "nearest-vectors": plans.nearest_embeddings,
    "bpe-round-trip": plans.bpe_round_trip,
    "token-files": plans.token_files,
    "shards": plans.document_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    parser = argparse.ArgumentParser(prog="python -m vanecast.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, plan in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument(
            "data", help="the folder with one <table>.parquet per table"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    COMMANDS[args.command](build_session(), args.data).write.parquet(args.output)
