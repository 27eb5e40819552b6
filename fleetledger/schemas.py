"""Input table schemas and the column groups shared across jobs."""

BUILD = ("package", "version", "release", "arch")
"""The columns that identify one build of a package."""

SERVER = ("uuid", "naam", "server_group", "email", "owner", "sl", "managed")
"""Server attributes in a snapshot; ``naam`` is the hostname and ``sl`` the service level."""

OWNERSHIP = ("server_group", "owner", "email", "sl", "managed")
"""The grouping columns for fleet history rollups."""

PACKAGE_ENTRY = "struct<name: string, version: string, release: string, arch: string, installtime: string>"
USER = "struct<username: string>"
DRIFT_BUCKETS = (
    "array<struct<key: string, doc_count: bigint,"
    " versions: struct<buckets: array<struct<key: string, doc_count: bigint>>>>>"
)

SNAPSHOT_RUNS = "run_id bigint, snapshot_date date, started_at timestamp"
SERVER_SNAPSHOTS = (
    "record_id bigint, run_id bigint, uuid string, naam string, name string, server_group string,"
    f" email string, owner string, sl string, managed boolean, extra_packages array<{PACKAGE_ENTRY}>"
)
LANDED_FILES = (
    "file_id bigint, feed string, file_path string, received_at timestamp, body string"
)
DRIFT_EXPORTS = f"export_id bigint, exported_at timestamp, buckets {DRIFT_BUCKETS}"

DB_SERVERS = (
    "server_id string, hostname string, server_group string, email string, owner string,"
    " lifecycle_status string, managed boolean, inventory_status string, last_seen timestamp,"
    " last_inventory_run bigint"
)
DB_PACKAGES = "package_id bigint, name string"
DB_PACKAGE_VERSIONS = "package_version_id bigint, package_id bigint, version string, release string, arch string"
DB_SERVER_PACKAGES = (
    "server_id string, package_version_id bigint, install_time timestamp"
)
ADVISORIES = "advisory_id bigint, package string, published date, severity string, first_affected string, fixed_version string"

PROJECTS = "project_id bigint, path_with_namespace string, readable boolean"
PROJECT_REQUESTS = "request_id bigint, identifiers string"
MERGE_REQUESTS = (
    f"project_id bigint, iid bigint, fetched_at timestamp, title string, state string, author {USER},"
    f" created_at string, merged_at string, updated_at string, merged_by {USER}, web_url string"
)
MR_APPROVALS = f"project_id bigint, iid bigint, fetched_at timestamp, approved_by array<struct<user: {USER}>>"
