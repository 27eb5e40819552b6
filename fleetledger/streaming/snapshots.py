"""Streaming version of the daily load, for snapshots arriving in an inbox as single files or folders.

The stream serves only as a file arrival notification. Each batch then reads complete snapshots with as
many tasks as their size requires, so a run is never partially loaded.
"""

from __future__ import annotations

import json
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetledger.filesystem import HadoopFolder
from fleetledger.functions.dates import leading_date, utc_date
from fleetledger.plans.arrivals import ConsumedFiles
from fleetledger.plans.inventory.load import (
    LoadOptions,
    get_consumed_records,
    get_last_loaded_run,
    load_snapshots,
)
from fleetledger.plans.quarantine import (
    UNREADABLE_INPUT_TABLE,
    RejectSummary,
    InvalidInputError,
    quarantine,
)
from fleetledger.plans.runs import Run, create_single_run
from fleetledger.schemas import SNAPSHOT_RUNS
from fleetledger.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
    scratch_scope,
)
from fleetledger.sinks.store import Store
from fleetledger.sources.json_files import Scan, list_files, source_path
from fleetledger.sources.snapshots import RUN_FILE, scan_snapshot, with_lost_counts
from fleetledger.sources.tables import empty_table
from fleetledger.streaming.batches import start_foreach_batch, make_inbox_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
CHANGED_FILE_REASON = "changed after it was loaded"


def load_arriving_snapshots(
    inbox: str,
    store: Store,
    options: LoadOptions | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load each file in ``inbox`` exactly once as a new run, one at a time and oldest first.

    The snapshot date is the yyyy-MM-dd in the file name, falling back to the UTC modification date. A completely
    unreadable file is quarantined and leaves the tables unchanged. Overwriting a loaded file does not create
    a new run; :func:`report_rewritten_files` reports it on the next start or batch.
    """
    spark, options = store.spark, _validate_streaming_options(options)
    file_name_date = leading_date(
        F.regexp_extract("_metadata.file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    )
    stream_df = (
        make_inbox_reader(spark, _BINARY_FILE_SCHEMA, max_files=1)
        .format("binaryFile")
        .load(inbox)
    )
    files_df = stream_df.select(
        source_path(), F.coalesce(file_name_date, utc_date(F.col("modificationTime")))
    )

    def process_batch(batch_df: DataFrame) -> None:
        report_rewritten_files(inbox, store, options.strict)
        for uri, snapshot_date in batch_df.take(1):
            run_id = get_last_loaded_run(store) + 1
            # Record the file as consumed before reading it, so that a change in between is also reported.
            lineage_cols = {
                "run_id": F.lit(run_id).cast("long"),
                "folder": F.col("file_path"),
            }
            ConsumedFiles(store).add(
                list_files(spark, _escape_glob_path(uri)).withColumns(lineage_cols)
            )
            scan = scan_snapshot(spark, _escape_glob_path(uri), run_id)
            if scan.rows.isEmpty() and not scan.rejects.isEmpty():
                quarantine(store, UNREADABLE_INPUT_TABLE, scan.rejects, options.strict)
            else:
                load_snapshots(
                    store,
                    scan,
                    create_single_run(spark, run_id, snapshot_date),
                    options,
                )

    report_rewritten_files(inbox, store, options.strict)
    return start_foreach_batch(files_df, store, "snapshot_inbox", process_batch, every)


def load_arriving_folders(
    inbox: str,
    store: Store,
    options: LoadOptions | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load each folder in ``inbox`` exactly once as a run, after :func:`announce_run` has marked it complete.

    Pending folders are loaded together in ``run_id`` order. Each batch compares the inbox with the
    ``consumed_files`` table, so out-of-order arrivals are neither missed nor reported twice. Records go to
    ``late_records`` if their file is added to an already loaded folder, or their folder arrives after a higher
    ``run_id``. An overwritten consumed file is reported in ``unreadable_input`` on the next start or batch.
    """
    spark, options = store.spark, _validate_streaming_options(options)
    reader = make_inbox_reader(spark, _BINARY_FILE_SCHEMA).options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    folder = F.substring_index(
        "file_path", "/", HadoopFolder(spark, inbox).uri.count("/") + 2
    )
    consumed_files = ConsumedFiles(store)

    def process_batch(_: DataFrame) -> None:
        pending_df, metrics = materialize_with_metrics(
            consumed_files.news(list_files(spark, inbox).withColumn("folder", folder)),
            changed=F.count_if("changed"),
        )
        runs = materialize(_parse_run_manifests(pending_df.where("run_id IS NULL")))
        new_run_files_df = pending_df.drop("run_id").join(
            runs.select("folder", "run_id"), "folder"
        )
        ready_df = materialize(
            pending_df.where("run_id IS NOT NULL").unionByName(new_run_files_df)
        )
        if metrics["changed"]:
            _quarantine_rewritten(store, ready_df.where("changed"), options.strict)

        late_paths = [
            row[0]
            for row in pending_df.where("run_id IS NOT NULL AND NOT changed")
            .select("file_path")
            .collect()
        ]
        if input_paths := [*_validate_run_folders(runs), *late_paths]:
            records_df, rejects_df = scan_snapshot(
                spark,
                list(map(_escape_glob_path, input_paths)),
                ready_df.where("NOT changed"),
            )
            records_df = (
                get_consumed_records(store).numbered_on(records_df)
                if late_paths
                else records_df
            )
            load_snapshots(
                store, Scan(records_df, rejects_df), runs.drop("folder"), options
            )
        consumed_files.add(ready_df)

    report_rewritten_files(inbox, store, options.strict)
    return start_foreach_batch(
        reader.load(inbox, "binaryFile").select("path"),
        store,
        "folder_inbox",
        process_batch,
        every,
    )


def report_rewritten_files(
    inbox: str, store: Store, strict: bool = False
) -> RejectSummary:
    """Record consumed files in ``inbox`` that have since changed in ``unreadable_input``, once per change.

    Spark's file source tracks files by path only, so a modified file does not trigger a batch. It is not reloaded
    because its run is complete; deliver corrections under a new name. If ``strict``, any modified file is an error.
    """
    if not store.parts(ConsumedFiles.TABLE):
        return RejectSummary()
    consumed_files = ConsumedFiles(store)
    with scratch_scope(), store.transaction():
        rewritten_df, count = materialize_and_count(
            consumed_files.rewritten(list_files(store.spark, inbox))
        )
        if not count:
            return RejectSummary()
        consumed_files.add(rewritten_df)
        return _quarantine_rewritten(store, rewritten_df, strict)


def announce_run(spark: SparkSession, folder: str, run: Run) -> None:
    """Mark ``folder`` as complete by writing a JSON manifest with the run's ID, snapshot date and start time."""
    HadoopFolder(spark, folder).publish_text(
        RUN_FILE, json.dumps(run._asdict(), default=lambda value: value.isoformat())
    )


def _quarantine_rewritten(
    store: Store, files_df: DataFrame, strict: bool
) -> RejectSummary:
    rejects_df = files_df.selectExpr(
        "run_id",
        "file_path",
        f"'{CHANGED_FILE_REASON}' AS reason",
        "'now ' || size || ' bytes' AS text",
    )
    return quarantine(
        store, UNREADABLE_INPUT_TABLE, with_lost_counts(rejects_df), strict
    )


def _parse_run_manifests(files_df: DataFrame) -> DataFrame:
    """Parse the manifests listed in ``files_df`` into one row per run, including its ``folder``."""
    manifests = (
        files_df.where(f"file_path = folder || '/{RUN_FILE}'")
        .select("file_path")
        .collect()
    )
    if not manifests:
        return empty_table(files_df.sparkSession, f"{SNAPSHOT_RUNS}, folder string")
    reader = files_df.sparkSession.read.schema(SNAPSHOT_RUNS)
    runs = reader.json(
        [_escape_glob_path(row.file_path) for row in manifests], multiLine=True
    )
    return runs.withColumn("folder", F.regexp_replace(source_path(), r"/[^/]*\z", ""))


def _validate_run_folders(runs: DataFrame) -> list[str]:
    run_rows = runs.collect()
    if len({run.run_id for run in run_rows if None not in run}) < len(run_rows):
        raise InvalidInputError(
            f"each {RUN_FILE} needs a run_id of its own, a snapshot_date and started_at: {run_rows}"
        )
    return [run.folder for run in run_rows]


def _validate_streaming_options(options: LoadOptions | None) -> LoadOptions:
    if options and (options.recreate or options.dry_run):
        raise ValueError(
            "a stream of snapshots can neither recreate the tables nor be a dry run"
        )
    return options or LoadOptions()


def _escape_glob_path(uri: str) -> str:
    """Decode ``uri`` and escape glob characters so that a reader treats it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
