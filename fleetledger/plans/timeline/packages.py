"""Package change detection between consecutive sightings of each server.

Most sightings are unchanged from the previous one. Package lists are therefore compared as whole arrays and
exploded only when they differ, so per-entry work scales with the number of changes, not the history size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.servers import package_list
from fleetledger.functions.versions import build_sort_key
from fleetledger.operators.joins import build_key_filter
from fleetledger.operators.keyed import latest_per_key
from fleetledger.plans.sightings import (
    explode_entries,
    filter_non_null_uuid,
    deduplicate_per_run,
)
from fleetledger.schemas import BUILD

_VERSION_FIELDS = ("version", "release")


def diff_runs(
    records: DataFrame, old_run_id: int | None, new_run_id: int | None
) -> DataFrame:
    """Return the builds ``added`` or ``removed`` per server. ``whole_server`` flags servers in only one run."""
    sightings = deduplicate_per_run(
        records.where(F.col("run_id").isin(old_run_id, new_run_id))
    )
    build_lists = sightings.groupBy("uuid").agg(
        F.first(
            F.when(F.col("run_id") == F.lit(old_run_id), _builds_array()),
            ignorenulls=True,
        ).alias("before"),
        F.first(
            F.when(F.col("run_id") == F.lit(new_run_id), _builds_array()),
            ignorenulls=True,
        ).alias("after"),
    )
    build_lists = build_lists.withColumn(
        "whole_server", F.expr("before IS NULL OR after IS NULL")
    )
    change_type = F.when(F.col("added"), "added").otherwise("removed")
    return _diff_builds(build_lists, ["uuid", "whole_server"]).select(
        "uuid", *BUILD, change_type.alias("change"), "whole_server"
    )


def compute_build_intervals(records: DataFrame) -> DataFrame:
    """Return one row per server, build and interval of consecutive sightings that include the build.

    ``closed_run`` is the run of the first sighting without the build, or null if it is still installed.
    """
    build_lists = _with_previous_builds(records)
    changes = _diff_builds(
        build_lists, ["uuid", "run_id", "previous_run", "final_run", "number", "total"]
    )
    build_window = Window.partitionBy("uuid", *BUILD).orderBy("run_id")
    intervals = changes.select(
        "uuid",
        *BUILD,
        F.col("run_id").alias("first_run"),
        F.coalesce(F.lead("previous_run").over(build_window), "final_run").alias(
            "last_run"
        ),
        (
            F.coalesce(F.lead("number").over(build_window), F.col("total") + 1)
            - F.col("number")
        ).alias("sightings"),
        F.lead("run_id").over(build_window).alias("closed_run"),
        "added",
    )
    return intervals.where("added").drop("added")


def detect_change_events(
    records: DataFrame, keep: Sequence[str] = (), order: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return install, removal, upgrade and downgrade events relative to each server's previous sighting.

    If a package and arch has several builds, the highest is used. ``keep`` lists extra columns to pass
    through from the later sighting, and ``order`` lists the columns that sightings are sorted by.
    """
    sighting_cols = ["uuid", "run_id", *keep]
    build_lists = _with_previous_builds(records, order).where(
        "previous_run IS NOT NULL"
    )
    entries = _explode_changed_lists(build_lists, sighting_cols).dropna(
        subset=list(BUILD)
    )
    version_struct = F.struct(*_VERSION_FIELDS)
    package_versions = entries.groupBy(*sighting_cols, "package", "arch").agg(
        F.sort_array(F.collect_list(F.when(~F.col("is_after"), version_struct))).alias(
            "old"
        ),
        F.sort_array(F.collect_list(F.when(F.col("is_after"), version_struct))).alias(
            "new"
        ),
    )
    old, new = F.col("old"), F.col("new")
    max_versions = package_versions.where(old != new).withColumns(
        {"old": _max_build_version(old), "new": _max_build_version(new)}
    )
    event_type = (
        F.when(old.isNull(), "installed")
        .when(new.isNull(), "removed")
        .when(new > old, "upgraded")
    )
    version_cols = [
        F.col(f"{side}.{field}.text").alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in _VERSION_FIELDS
    ]
    changed = max_versions.where(~old.eqNullSafe(new))
    return changed.select(
        *sighting_cols,
        "package",
        "arch",
        event_type.otherwise("downgraded").alias("event"),
        *version_cols,
    )


def get_builds_as_of(
    records: DataFrame, runs: DataFrame, audit_dates: Sequence[date]
) -> DataFrame:
    """Return each server's builds as of each audit date, using its latest snapshot on or before that date.

    Each record is assigned only to the first audit date on or after its snapshot date. The latest record per
    server and audit date is then forward-filled to dates with no newer record, so extra dates do not require
    reshuffling the records. Runs after the last audit date are not read.
    """
    dates = F.lit(sorted(set(audit_dates))).cast("array<date>")
    first_audit_date = F.get(
        F.filter(dates, lambda day: day >= F.col("snapshot_date")), 0
    )
    run_periods = runs.select(
        "run_id", "snapshot_date", first_audit_date.alias("period")
    ).where("period IS NOT NULL")
    candidates = filter_non_null_uuid(
        build_key_filter(run_periods.select("run_id"))(records)
    ).join(run_periods, "run_id")
    latest_records = latest_per_key(
        candidates, ["uuid", "period"], ["snapshot_date", "run_id", "record_id"]
    )
    validity_intervals = latest_records.withColumn(
        "superseded",
        F.lead("period").over(Window.partitionBy("uuid").orderBy("period")),
    )
    covered_dates = F.filter(
        dates,
        lambda day: (day >= F.col("period"))
        & F.coalesce(day < F.col("superseded"), F.lit(True)),
    )
    entries = explode_entries(
        validity_intervals,
        [covered_dates.alias("answered"), "uuid", "snapshot_date", "owner"],
    )
    return entries.select(
        F.explode("answered").alias("audit_date"),
        "uuid",
        *BUILD,
        "snapshot_date",
        "owner",
    ).distinct()


def _builds_array() -> Column:
    return F.coalesce(package_list(*BUILD), F.array())


def _with_previous_builds(
    records: DataFrame, order: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return sightings with their current (``after``) and previous (``before``) builds, row number and total count."""
    server_window = Window.partitionBy("uuid").orderBy(*order)
    unbounded_window = server_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sightings = deduplicate_per_run(records).withColumn("after", _builds_array())
    return sightings.withColumns(
        {
            "before": F.lag("after").over(server_window),
            "previous_run": F.lag("run_id").over(server_window),
            "number": F.row_number().over(server_window),
            "final_run": F.max("run_id").over(unbounded_window),
            "total": F.count("*").over(unbounded_window),
        }
    )


def _explode_changed_lists(build_lists: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode the ``before`` and ``after`` arrays for rows where they differ."""
    before = F.coalesce("before", F.array())
    after = F.coalesce("after", F.array())
    changed = build_lists.where(before != after).withColumn("boundary", F.size(before))
    exploded = changed.select(
        *keep, "boundary", F.posexplode(F.concat(before, after)).alias("place", "build")
    )
    return exploded.select(
        *keep, "build.*", F.expr("place >= boundary").alias("is_after")
    )


def _diff_builds(build_lists: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the symmetric difference of ``before`` and ``after``. ``added`` is true for builds only in ``after``."""
    grouped_builds = _explode_changed_lists(build_lists, keep).groupBy(*keep, *BUILD)
    build_presence = grouped_builds.agg(
        F.bool_and("is_after").alias("added"),
        F.bool_or("is_after").alias("listed_after"),
    )
    return build_presence.where("added OR NOT listed_after").drop("listed_after")


def _max_build_version(builds: Column) -> Column:
    return F.array_max(
        F.transform(
            builds, lambda build: build_sort_key(build["version"], build["release"])
        )
    )
