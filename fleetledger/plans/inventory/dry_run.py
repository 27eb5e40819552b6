"""Preview what a load would write, without modifying any table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.install_time import ZONE_OFFSETS
from fleetledger.functions.servers import package_count
from fleetledger.plans.inventory import rows
from fleetledger.plans.inventory.rows import (
    PARSED_COUNT_COLUMNS,
    ZoneOffsets,
    count_parsed_rows,
)
from fleetledger.session import run_concurrently


def summarize_files(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each file's ``status`` (ok or malformed) and, for valid files, the row counts that would be loaded."""
    file_counts = files.select("file_id").join(
        count_parsed_rows(parsed, ["file_id", "reason"]), "file_id", "left"
    )
    is_valid = F.col("reason").isNull()
    return file_counts.select(
        "file_id",
        F.coalesce("reason", F.lit("ok")).alias("status"),
        *(
            F.when(is_valid, F.coalesce(count_col, F.lit(0))).alias(count_col)
            for count_col in PARSED_COUNT_COLUMNS
        ),
    )


def sample_rows(
    records: DataFrame, source_col: str, zone_offsets: ZoneOffsets = ZONE_OFFSETS
) -> dict[str, str]:
    """Return one sample ``server``, ``package`` and ``rollup`` row as JSON, omitting row types with no output.

    All samples come from a single run or file, identified by ``source_col``, so only that one is aggregated.
    """
    source_row = (
        records.where(package_count() > 0).select(source_col).first()
        or records.select(source_col).first()
    )
    if not source_row:
        return {}
    row_builders = {
        "server": rows.server_rows,
        "package": rows.keyed_package_rows,
        "rollup": rows.rollup_rows,
    }
    source_records = records.where(F.col(source_col) == source_row[0])
    actions = [
        partial(
            _first_row_as_json, build_rows(source_records, [source_col], zone_offsets)
        )
        for build_rows in row_builders.values()
    ]
    samples = run_concurrently(records.sparkSession, *actions)
    return {
        row_type: sample
        for row_type, sample in zip(row_builders, samples, strict=True)
        if sample
    }


def _first_row_as_json(table: DataFrame) -> str | None:
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    first_row = table.limit(1).select(as_json).first()
    return first_row and first_row[0]
