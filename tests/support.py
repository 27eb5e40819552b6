"""Helpers for building small tables and comparing results."""

import csv
import json
import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger import schemas
from fleetledger.catalog import get_reference_sql, expand_subqueries

TABLES = (
    "snapshot_runs",
    "server_snapshots",
    "landed_files",
    "drift_exports",
    "db_servers",
    "db_packages",
    "db_package_versions",
    "db_server_packages",
    "projects",
    "project_requests",
    "merge_requests",
    "mr_approvals",
    "advisories",
)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def server_uuid(number):
    return f"{number:08x}-aaaa-4bbb-8ccc-0123456789ab"


def make_package_entry(
    name,
    version="1",
    release="1",
    arch="x86_64",
    installtime="01/02/25 03:04:05 PM UTC",
):
    return {
        "name": name,
        "version": version,
        "release": release,
        "arch": arch,
        "installtime": installtime,
    }


def make_snapshot_record(run_id, uuid, packages=(), **fields):
    """Build a snapshot record. Each package may be a full entry or just a name."""
    entries = (
        None
        if packages is None
        else [
            make_package_entry(item) if isinstance(item, str) else item
            for item in packages
        ]
    )
    return {
        "run_id": run_id,
        "uuid": uuid,
        "naam": "host",
        "extra_packages": entries,
        **fields,
    }


def create_records_df(spark, records):
    """Create a DataFrame of snapshot records, defaulting ``record_id`` to the record's 1-based position."""
    return create_df(
        spark,
        schemas.SERVER_SNAPSHOTS,
        [{"record_id": n, **row} for n, row in enumerate(records, 1)],
    )


def create_runs_df(spark, *snapshot_dates):
    """Create a DataFrame with one run per snapshot date, numbered from 1 and starting at 02:00 UTC on that date."""
    runs = [
        (n, date.fromisoformat(day), utc(f"{day}T02:00"))
        for n, day in enumerate(snapshot_dates, 1)
    ]
    return create_df(spark, schemas.SNAPSHOT_RUNS, runs)


def make_mr_fetch(project_id, iid, fetched_at="2026-01-04T03:00", **fields):
    users = {
        role: {"username": fields.pop(role)}
        for role in ("author", "merged_by")
        if role in fields
    }
    return {
        "project_id": project_id,
        "iid": iid,
        "fetched_at": utc(fetched_at),
        **users,
        **fields,
    }


def make_approval_response(project_id, iid, approvers, fetched_at="2026-01-04T03:01"):
    return make_mr_fetch(
        project_id,
        iid,
        fetched_at,
        approved_by=[{"user": {"username": name}} for name in approvers],
    )


def create_arrow_table(schema, rows):
    """Create an Arrow table from dicts (missing columns become null) or tuples in column order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder, **rows_by_table):
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        table = create_arrow_table(
            getattr(schemas, name.upper()), rows_by_table.get(name, [])
        )
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(expand_subqueries(sql))
        return result.columns, [plain(row) for row in result.fetchall()]


def expected_rows(data_dir, query, sql_name):
    """Run the reference SQL file stored alongside ``query`` and return its rows."""
    return run_sql(data_dir, get_reference_sql(query, sql_name))[1]


def plain(value):
    """Recursively convert dicts, lists and rows to plain tuples."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted plain tuples, with timestamps converted to naive UTC."""

    def to_naive_utc(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).replace(tzinfo=None)
        return tuple(map(to_naive_utc, value)) if isinstance(value, tuple) else value

    return sorted(
        (
            to_naive_utc(plain(row))
            for row in (df.select(*columns) if columns else df).collect()
        ),
        key=_nulls_first_key,
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = sorted(actual, key=_nulls_first_key), sorted(
        expected, key=_nulls_first_key
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected, strict=False)
        if not _is_close(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def read_csv(folder):
    """Read a directory of CSV files in filename order and return their shared header and records."""
    headers, records = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        headers.add(tuple(header))
        records += map(tuple, rows)
    (header,) = headers
    return header, records


def read_json_lines(folder):
    paths = sorted(Path(folder).rglob("part-*.json"))
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df, operator_prefix, metric):
    """Execute ``df`` and return ``metric`` for each physical operator whose name starts with ``operator_prefix``."""

    def walk(node):
        if node.nodeName().startswith(operator_prefix):
            yield node.metrics().apply(metric).value()
        children = [node.children().apply(n) for n in range(node.children().size())]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from walk(child)

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _nulls_first_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_nulls_first_key, value))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
