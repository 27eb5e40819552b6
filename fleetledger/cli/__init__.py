"""Command-line interface. Each module registers its subcommands, which return an exit code or None for 0."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from fleetledger.cli import inventory, merge_requests, queries, streams
from fleetledger.session import get_session, get_submitted_settings

log = logging.getLogger("fleetledger")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetledger", description="Fleet inventory and merge-request jobs on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    for module in (inventory, merge_requests, streams, queries):
        module.add_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            args.run(spark or get_session(settings=get_submitted_settings()), args) or 0
        )
    except (ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
