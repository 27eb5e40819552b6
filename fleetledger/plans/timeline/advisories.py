"""Reports on server exposure to security advisories and on remediation by owners.

An advisory *affects* a sighting that lists its package at a version from ``first_affected`` (inclusive) to
``fixed_version`` (exclusive); a null bound means unbounded. A server has one sighting per date. *Today* is the
latest date of any sighting, and advisories not published by then are ignored. An *exposure* is a maximal
sequence of a server's consecutive sightings affected by one advisory. Days without a sighting do not end it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fleetledger.functions.servers import package_count, package_list
from fleetledger.functions.versions import version_sort_key
from fleetledger.operators.joins import build_key_filter, lookup
from fleetledger.plans.sightings import (
    daily_sightings,
    explode_entries,
    filter_non_null_uuid,
)
from fleetledger.scratch import materialize, materialize_with_metrics
from fleetledger.session import joins_split_at, shuffles_of_at_least, tasks_of_at_most
from fleetledger.sinks.files import estimate_task_count

_CONTACT = ("naam", "owner", "email", "sl")
_ADVISORY = ("advisory_id", "package", "severity", "fixed_version", "published")

# Target rows per sort task, counting records, package entries and entry-advisory pairs.
_ROWS_PER_TASK = 500_000

# Compressed bytes read per task. Package lists expand up to 12x in memory.
_TASK_BYTES = 16 * 2**20

# Lower limit for shuffle join tasks, because each entry fans out to one row per advisory on its version.
_JOIN_BYTES = 2 * 2**20

ReportBuilder = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def compute_with_bounded_tasks(
    build_report: ReportBuilder,
    records: DataFrame,
    runs: DataFrame,
    advisories: DataFrame,
) -> DataFrame:
    """Compute :func:`open_exposures` or :func:`remediation` with task sizes independent of the history size.

    The reports set the partition count of their per-server sorts. Scans, aggregations and joins too large to
    broadcast depend on the session config at execution time, so the report is materialized eagerly here.
    """
    spark = records.sparkSession
    with (
        shuffles_of_at_least(
            spark,
            estimate_task_count(
                records, _count_records_and_entries(records), _ROWS_PER_TASK
            ),
        ),
        tasks_of_at_most(spark, _TASK_BYTES),
        joins_split_at(spark, _JOIN_BYTES),
    ):
        return materialize(build_report(records, runs, advisories))


def open_exposures(
    records: DataFrame, runs: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Return one row per server seen today and advisory that affects it, with the lowest affected ``version``.

    ``days_exposed`` counts from ``affected_since`` or the advisory's publication date, whichever is later.
    """
    today = _get_latest_snapshot_date(records, runs)
    seen_today = F.col("snapshot_date") == F.lit(today)
    exposures = _group_exposure_intervals(
        _find_affected_entries(records, runs, advisories, today)
    ).agg(
        F.min("snapshot_date").alias("affected_since"),
        F.min(F.when(seen_today, F.struct("version_rank", "version", *_CONTACT))).alias(
            "now"
        ),
    )
    return exposures.where("now IS NOT NULL").select(
        "uuid",
        "advisory_id",
        *(f"now.{field}" for field in _CONTACT),
        "package",
        "now.version",
        "severity",
        "fixed_version",
        "published",
        "affected_since",
        F.datediff(F.lit(today), F.greatest("affected_since", "published")).alias(
            "days_exposed"
        ),
    )


def remediation(
    records: DataFrame, runs: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Aggregate exposure outcomes since publication, by severity and the owner at the start of the exposure.

    An exposure is ``closed`` if a later sighting exists, ``still_open`` if it lasts until today, and otherwise
    ``unreported``. It is ``reopened`` if the server had an earlier exposure to the same advisory. Durations are
    whole days with low cardinality, so the exact median is computed from pre-aggregated frequency counts.
    """
    today = _get_latest_snapshot_date(records, runs)
    affected_entries = _find_affected_entries(records, runs, advisories, today).where(
        "snapshot_date >= published"
    )
    exposures = _group_exposure_intervals(affected_entries).agg(
        F.min(F.struct("snapshot_date", "owner")).alias("first"),
        F.max(F.struct("snapshot_date", "next_date")).alias("last"),
    )
    outcomes = exposures.select(
        "first.owner",
        "severity",
        F.datediff("last.next_date", "first.snapshot_date").alias("days"),
        (F.col("last.snapshot_date") == F.lit(today)).alias("open"),
        F.expr("series > min(series) OVER (PARTITION BY uuid, advisory_id) AS again"),
    )
    agg_exprs = {
        "exposures": "sum(count)",
        "closed": "sum(IF(days IS NULL, 0, count))",
        "still_open": "sum(IF(open, count, 0))",
        "unreported": "sum(IF(days IS NULL AND NOT open, count, 0))",
        "reopened": "sum(IF(again, count, 0))",
        "median_days": "percentile(days, 0.5, count)",
        "max_days": "max(days)",
    }
    by_owner_severity = (
        outcomes.groupBy(*outcomes.columns).count().groupBy("owner", "severity")
    )
    return by_owner_severity.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )


def build_upgrade_plan(
    records: DataFrame, runs: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Return the smallest safe upgrade for each vulnerable package version on each server seen today.

    ``target_version`` is the lowest fixed version above the installed one that no advisory for the package affects,
    or null if there is none. ``servers_on_target`` counts the servers already on it. Only today's runs are read.
    """
    today = F.lit(_get_latest_snapshot_date(records, runs))
    todays_runs = runs.where(F.col("snapshot_date") == today)
    sightings = daily_sightings(
        build_key_filter(todays_runs.select("run_id"))(records), todays_runs
    )
    entries = explode_entries(
        sightings, ["uuid", "snapshot_date", "naam", "owner"], ["package", "version"]
    ).drop("position")
    installed = materialize(entries.dropna(subset=["package", "version"]).distinct())
    holders = installed.groupBy("package", "version").agg(F.count("*").alias("servers"))
    upgrades = materialize(
        _find_upgrade_targets(holders, advisories.where(F.col("published") <= today))
    )
    return lookup(
        installed.select("uuid", "package", "version", "naam", "owner"),
        upgrades,
        ["package", "version"],
    )


def _find_upgrade_targets(holders: DataFrame, advisories: DataFrame) -> DataFrame:
    """Find upgrade targets with a sweep line over each package's distinct versions, avoiding a range join.

    In ascending order, a running sum of range starts minus range ends counts the advisories affecting a version.
    In descending order, the last unaffected fixed version is the target, even with overlapping or adjacent ranges.
    """
    lower_bound = F.col("first_affected")
    upper_bound = F.col("fixed_version")
    ranges = advisories.where(
        lower_bound.isNull()
        | upper_bound.isNull()
        | (version_sort_key(lower_bound) < version_sort_key(upper_bound))
    )
    range_starts = ranges.select(
        "package", lower_bound.alias("version"), F.lit(1).alias("change")
    )
    range_ends = ranges.where(upper_bound.isNotNull()).select(
        "package", upper_bound, F.lit(-1)
    )
    sweep_points = (
        range_starts.union(range_ends)
        .unionByName(holders, allowMissingColumns=True)
        .groupBy("package", "version")
    )
    version_totals = sweep_points.agg(
        F.sum("change").alias("change"), F.zeroifnull(F.sum("servers")).alias("servers")
    )

    package_window = Window.partitionBy("package")
    target_struct = F.expr(
        "struct(version AS target_version, servers AS servers_on_target)"
    )
    safe_target = F.when(
        (F.col("change") < 0) & (F.col("advisory_count") == 0), target_struct
    )
    return (
        version_totals.withColumn("order", version_sort_key(F.col("version")))
        .withColumn(
            "advisory_count", F.sum("change").over(package_window.orderBy("order"))
        )
        .withColumn(
            "target",
            F.last(safe_target, ignorenulls=True).over(
                package_window.orderBy(F.desc("order"))
            ),
        )
        .where("advisory_count > 0 AND servers > 0")
        .select("package", "version", "advisory_count", "target.*")
    )


def _get_latest_snapshot_date(records: DataFrame, runs: DataFrame) -> date | None:
    return (
        runs.join(filter_non_null_uuid(records).select("run_id").distinct(), "run_id")
        .agg(F.max("snapshot_date"))
        .first()[0]
    )


def _count_records_and_entries(records: DataFrame) -> int:
    """Return the combined count of records and their package list entries."""
    return records.agg(F.sum(package_count() + 1)).first()[0] or 0


def _find_affected_entries(
    records: DataFrame, runs: DataFrame, advisories: DataFrame, today: date | None
) -> DataFrame:
    """Return one row per package entry and matching advisory, with the sighting's ``number`` and ``next_date``.

    Spark sizes tasks by compressed bytes and cannot predict the fan-out from exploding lists and joining advisories.
    Rows are therefore counted up front to choose the partition count for repartitioning by server.
    """
    published_advisories = advisories.where(F.col("published") <= F.lit(today))
    affected_versions, metrics = materialize_with_metrics(
        _find_affected_versions(records, published_advisories), pairs=F.sum("listings")
    )
    num_partitions = estimate_task_count(
        records,
        _count_records_and_entries(records) + (metrics["pairs"] or 0),
        _ROWS_PER_TASK,
    )

    server_window = Window.partitionBy("uuid").orderBy("snapshot_date")
    pruned_records = records.withColumn(
        "extra_packages", package_list("name", "version")
    )
    sightings = daily_sightings(pruned_records, runs, num_partitions).withColumns(
        {
            "number": F.row_number().over(server_window),
            "next_date": F.lead("snapshot_date").over(server_window),
        }
    )
    entries = explode_entries(
        sightings,
        ["uuid", "snapshot_date", "number", "next_date", *_CONTACT],
        ["package", "version"],
    )
    # Spark skips this final shuffle if the affected versions are broadcast.
    return lookup(
        entries, affected_versions.drop("listings"), ["package", "version"]
    ).repartition(num_partitions, "uuid")


def _find_affected_versions(records: DataFrame, advisories: DataFrame) -> DataFrame:
    """Match advisory ranges once per distinct version, so that package entries only need an equi-join."""
    sort_key = F.col("order")
    entries = (
        explode_entries(records, [], ["package", "version"])
        .select("package", "version")
        .dropna()
    )
    version_counts = entries.groupBy("package", "version").agg(
        F.count("*").alias("listings")
    )
    advisory_ranges = advisories.withColumns(
        {
            "low": version_sort_key(F.col("first_affected")),
            "high": version_sort_key(F.col("fixed_version")),
        }
    )
    return (
        lookup(
            version_counts.withColumn("order", version_sort_key(F.col("version"))),
            advisory_ranges,
            ["package"],
        )
        .where(
            "(first_affected IS NULL OR order >= low) AND (fixed_version IS NULL OR order < high)"
        )
        .withColumn(
            "version_rank",
            F.row_number().over(Window.partitionBy("advisory_id").orderBy(sort_key)),
        )
        .select(*_ADVISORY, "version", "version_rank", "listings")
    )


def _group_exposure_intervals(affected_entries: DataFrame) -> GroupedData:
    """Group entries into exposures using gaps and islands: sighting number minus rank is constant per ``series``."""
    affected_rank = F.dense_rank().over(
        Window.partitionBy("uuid", "advisory_id").orderBy("number")
    )
    return affected_entries.withColumn(
        "series", F.col("number") - affected_rank
    ).groupBy("uuid", *_ADVISORY, "series")
