"""CLI command for running a streaming job on an inbox folder."""

from __future__ import annotations

from argparse import Namespace
from inspect import signature

from pyspark.sql import SparkSession

from fleetledger import schemas
from fleetledger.cli.common import AddParser, add_command
from fleetledger.sinks.store import Store
from fleetledger.streaming import feeds, inventory, merge_requests
from fleetledger.streaming.batches import read_inbox, limit_task_size

JOBS = {
    "current-servers": inventory.keep_current_servers,
    "package-history": inventory.append_package_history,
    "rollup": inventory.keep_rollup,
    "weekly-installs": inventory.count_weekly_installs,
    "server-status": inventory.track_server_status,
    "requests": merge_requests.keep_requests,
    "month-counts": merge_requests.count_by_month,
    "approval-join": merge_requests.pair_with_answers,
    "feed-health": feeds.watch_feeds,
}

# Input schemas keyed by job parameter name. Each key is also a CLI option.
INBOXES = {
    "records": schemas.SERVER_SNAPSHOTS,
    "fetches": schemas.MERGE_REQUESTS,
    "approvals": schemas.MR_APPROVALS,
    "files": schemas.LANDED_FILES,
}
STATIC_TABLES = {"runs": schemas.SNAPSHOT_RUNS, "projects": schemas.PROJECTS}


def add_commands(add_parser: AddParser) -> None:
    parser = add_command(add_parser, "stream", stream)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--store", required=True, help="the folder for the job's tables and checkpoint"
    )
    for name in INBOXES:
        parser.add_argument(
            f"--{name}",
            metavar="INBOX",
            help=f"the folder in which {name} land as Parquet",
        )
    for name in STATIC_TABLES:
        parser.add_argument(f"--{name}", metavar="PARQUET", help=f"the table of {name}")
    parser.add_argument(
        "--max-files", type=int, help="the most files per batch and inbox"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep polling, such as '5 minutes' (default: drain and stop)",
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the files that arrive in an inbox."""
    job, inputs = JOBS[args.job], {}
    for name in signature(job).parameters.keys() & (INBOXES | STATIC_TABLES).keys():
        path = getattr(args, name)
        if not path:
            raise ValueError(f"{args.job} needs --{name}")
        if name in INBOXES:
            inputs[name] = read_inbox(spark, path, INBOXES[name], args.max_files)
        else:
            inputs[name] = spark.read.schema(STATIC_TABLES[name]).parquet(path)
    with limit_task_size(spark):
        job(
            **inputs, store=Store(spark, args.store), every=args.every
        ).awaitTermination()
