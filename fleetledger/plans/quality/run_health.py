"""Pre-load health check for snapshot runs.

A load deletes any rows absent from its snapshot, so an empty, partial or outdated snapshot would
clear the dashboards or revert them to stale data. Run this check before loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assess_run_health(
    records: DataFrame,
    runs: DataFrame,
    min_coverage: float = 0.8,
    lookback_runs: int = 5,
) -> DataFrame:
    """Return each run's record and server counts, its ``coverage`` of the baseline fleet size, and a ``verdict``.

    The baseline is the maximum server count of the previous ``lookback_runs`` runs. The verdict is the first
    match among ``empty``, ``outdated`` (an earlier run has a later snapshot date), ``partial`` and ``ok``.
    """
    run_counts = records.groupBy("run_id").agg(
        F.count("*").alias("records"), F.count_distinct("uuid").alias("servers")
    )
    # There is only one row per run from here on, so an unpartitioned window is cheap.
    run_window = Window.orderBy("run_id")
    run_stats = (
        runs.join(run_counts, "run_id", "left")
        .fillna(0, ["records", "servers"])
        .withColumn(
            "coverage",
            F.try_divide(
                "servers",
                F.max("servers").over(run_window.rowsBetween(-lookback_runs, -1)),
            ),
        )
    )
    running_max_date = F.max("snapshot_date").over(run_window)
    verdict = (
        F.when(F.col("records") == 0, "empty")
        .when(F.col("snapshot_date") < running_max_date, "outdated")
        .when(F.col("coverage") < min_coverage, "partial")
        .otherwise("ok")
    )
    return run_stats.select(
        "run_id",
        "snapshot_date",
        "records",
        "servers",
        "coverage",
        verdict.alias("verdict"),
    )
