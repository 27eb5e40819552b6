"""Working space for jobs, in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetledger.filesystem import ManagedFolder
from fleetledger.sinks.files import write_table

log = logging.getLogger(__name__)

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetledger-"))
    return sc.getCheckpointDir()


def new_job_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for the tables and files of one job run."""
    path = f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    log.info("%s writes to %s", job_name, path)
    return path


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is kept until the application or :func:`scratch_scope` ends.

    Unlike a cache, the table survives executor loss. It also truncates the lineage, allows column
    pruning per reader, and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark, scope = rows.sparkSession, _scope.get()
    folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
    if scope is not None:
        scope.append(folder)
    table = write_table(rows, folder.root, **parquet_options)
    if scope is None:
        folder.delete_on_exit()
    return table


def checkpoint_in_order(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory. Unlike a scratch table, this preserves partitioning and row order."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Intended for long-running and streaming jobs."""
    token = _scope.set(folders := [])
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.delete()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    table, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return table, metrics["rows_written"]
