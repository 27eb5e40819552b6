"""Pre-import validation of snapshots against the constraints of the relational inventory schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.install_time import local_time_status
from fleetledger.functions.json_text import GENERIC_OBJECT_SCHEMA, parse_array_lenient
from fleetledger.functions.servers import hostname, is_uuid
from fleetledger.plans.sightings import explode_entries
from fleetledger.sources.json_files import explode_array_objects
from fleetledger.sources.snapshots import ENTRY_KEYS, PACKAGES_KEY

# Maximum length, in characters, of each string column in the relational schema.
SERVER_MAX_LENGTHS = {
    "hostname": 255,
    "server_group": 100,
    "email": 255,
    "owner": 100,
    "sl": 20,
}
ENTRY_MAX_LENGTHS = {"name": 255, "version": 100, "release": 100, "arch": 50}

# Keys that a strict import requires in each server object, in addition to the package list key.
REQUIRED_SERVER_KEYS = ("uuid", "group", "email", "owner", "sl", "managed")

MALFORMED_FILE = "(malformed)"


def find_constraint_violations(records: DataFrame) -> DataFrame:
    """Return one row per value with a ``null``, ``too_long`` or ``format`` violation.

    ``position`` is 0 for server-level fields, and otherwise the entry's position in the package list.
    """
    uuid = F.col("uuid")
    raw_install_time = F.col("installtime")
    server_checks = {
        "uuid": F.when(uuid.isNull(), "null").when(~is_uuid(uuid), "format"),
        **{
            field: _text_violation(field, max_length, field == "hostname")
            for field, max_length in SERVER_MAX_LENGTHS.items()
        },
    }
    entry_checks = {
        **{
            field: _text_violation(field, max_length, True)
            for field, max_length in ENTRY_MAX_LENGTHS.items()
        },
        "installtime": F.when(
            local_time_status(raw_install_time) == "invalid", "format"
        ),
    }
    servers = records.withColumns({"position": F.lit(0), "hostname": hostname()})
    entries = explode_entries(records, ["run_id", "record_id"], ENTRY_KEYS)
    return _unpivot_failed_checks(servers, server_checks).union(
        _unpivot_failed_checks(entries, entry_checks)
    )


def find_missing_keys(files: DataFrame, packages_key: str = PACKAGES_KEY) -> DataFrame:
    """Count the ``objects`` missing each required key per raw snapshot file, with the first affected server's position.

    A key with a null value counts as present. A malformed file is reported under the single key ``(malformed)``.
    """
    server = F.col("object")
    missing_server_keys = F.array_except(
        F.lit([*REQUIRED_SERVER_KEYS, packages_key]), F.map_keys(server)
    )
    entries = F.array_compact(
        parse_array_lenient(
            F.try_element_at(server, F.lit(packages_key)), GENERIC_OBJECT_SCHEMA
        )
    )
    missing_entry_keys = F.flatten(
        F.transform(
            entries,
            lambda entry: F.array_except(F.lit(list(ENTRY_KEYS)), F.map_keys(entry)),
        )
    )
    missing_keys = F.concat(
        missing_server_keys,
        F.transform(missing_entry_keys, lambda key: F.concat(F.lit("package."), key)),
    )
    violations = explode_array_objects(files).select(
        "file_id",
        "position",
        F.explode(F.coalesce(missing_keys, F.lit([MALFORMED_FILE]))).alias(
            "missing_key"
        ),
    )
    return violations.groupBy("file_id", "missing_key").agg(
        F.nullif(F.count("position"), F.lit(0)).alias("objects"),
        F.min("position").alias("first_position"),
    )


def _text_violation(field: str, max_length: int, required: bool) -> Column:
    too_long = F.when(F.length(field) > max_length, "too_long")
    return too_long.when(F.col(field).isNull(), "null") if required else too_long


def _unpivot_failed_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    id_columns = ["run_id", "record_id", "position"]
    check_results = df.select(
        *id_columns, *(check.alias(field) for field, check in checks.items())
    )
    failed_rows = check_results.where(F.coalesce(*checks).isNotNull())
    return failed_rows.unpivot(id_columns, list(checks), "field", "problem").where(
        "problem IS NOT NULL"
    )
