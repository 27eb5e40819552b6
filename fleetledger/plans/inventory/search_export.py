"""Export the stored tables as documents for dashboards backed by a search index.

The files use the newline-delimited bulk format: an action line with the target index and ID, then the
document. Every document has a stable ID, so posting a file is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.plans.inventory.load import get_loaded_table_names
from fleetledger.plans.inventory.tables import (
    PACKAGE_HISTORY,
    PACKAGES,
    ROLLUP_HISTORY,
    SERVER_HISTORY,
    SERVERS,
)
from fleetledger.schemas import BUILD, OWNERSHIP, SERVER
from fleetledger.sinks.files import make_text_writer
from fleetledger.sinks.store import Store

DOCUMENTS_PER_FILE = 2000
EXPORTED_DOCUMENTS_TABLE = "exported_documents"

# The field names and timestamp format that the dashboards expect.
DOCUMENT_FIELD_NAMES = {
    "server_group": "group",
    "package": "name",
    "packages": "extraPackages",
    "run_at": "@timestamp",
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timeZone": "UTC",
}


def _fields(*columns: str) -> list[Column]:
    return [
        F.col(column).alias(DOCUMENT_FIELD_NAMES.get(column, column))
        for column in columns
    ]


def _package_fields(time_column: str) -> list[Column]:
    server = F.struct(*_fields(*SERVER))
    package = F.struct(*_fields(*BUILD, "installtime"))
    return [server.alias("server"), package.alias("package"), *_fields(time_column)]


def build_search_documents(
    store: Store, table_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Build one (target, doc_id, run_id, document) row for each row of the inventory tables in the store.

    Each table is read under the name it was last loaded with, unless ``table_names`` overrides it.
    """
    count_columns = ("server_count", "package_count", "unique_package_count")
    record_key = ("run_id", "record_id")
    bucket_hash = F.md5(F.to_json(F.struct(*_fields(*OWNERSHIP)), _JSON_OPTIONS))
    document_specs = {
        SERVERS.name: (
            [F.coalesce("uuid", "doc_id")],
            _fields(*SERVER, "package_count", "snapshot_date", "packages"),
        ),
        PACKAGES.name: (["doc_id"], _package_fields("snapshot_date")),
        ROLLUP_HISTORY.name: (
            ["run_id", bucket_hash],
            _fields(*OWNERSHIP, *count_columns, "run_at"),
        ),
        SERVER_HISTORY.name: (
            record_key,
            _fields(*SERVER, "package_count", "run_at", "packages"),
        ),
        PACKAGE_HISTORY.name: ([*record_key, "position"], _package_fields("run_at")),
    }
    overrides = {**get_loaded_table_names(store), **(table_names or {})}
    if missing := set(overrides.values()) - set(store.tables()):
        raise ValueError(f"the store lacks the tables {sorted(missing)}")
    document_dfs = [
        store.read(name).select(
            F.lit(name).alias("target"),
            F.concat_ws("_", *id_columns).alias("doc_id"),
            "run_id",
            F.to_json(F.struct(*fields), _JSON_OPTIONS).alias("document"),
        )
        for default, (id_columns, fields) in document_specs.items()
        if (name := overrides.get(default, default)) in store.tables()
    ]
    if not document_dfs:
        raise ValueError(f"the store has none of the tables {list(document_specs)}")
    return reduce(DataFrame.union, document_dfs)


def export_changes(
    store: Store,
    path: str,
    table_names: Mapping[str, str] | None = None,
    documents_per_file: int = DOCUMENTS_PER_FILE,
    full_export: bool = False,
) -> None:
    """Write the bulk requests that sync a search index with the table changes since the last export.

    The requests index the documents of runs not yet exported (all documents with ``full_export``) and
    delete stale or expired ones. The output is partitioned into ``target=<table>`` folders, and each
    file is the body of one bulk request.
    """
    documents = build_search_documents(store, table_names)
    join_keys = ["target", "doc_id"]
    current_keys = documents.drop("document")
    with store.transaction():
        exported = (
            store.read(EXPORTED_DOCUMENTS_TABLE)
            if store.parts(EXPORTED_DOCUMENTS_TABLE)
            else current_keys.limit(0)
        )
        if not full_export:
            exported_runs = exported.select("target", "run_id").distinct()
            documents = lookup(
                documents, exported_runs, exported_runs.columns, "left_anti"
            )
        changes = documents.unionByName(
            exported.join(current_keys, join_keys, "left_anti"),
            allowMissingColumns=True,
        )

        metadata = F.struct(
            F.col("target").alias("_index"), F.col("doc_id").alias("_id")
        )
        action = F.create_map(
            F.when(F.isnull("document"), "delete").otherwise("index"), metadata
        )
        requests = changes.select(
            "target", F.concat_ws("\n", F.to_json(action), "document")
        )
        make_text_writer(requests, folder_per="target").option(
            "maxRecordsPerFile", documents_per_file
        ).text(path)
        store.replace(EXPORTED_DOCUMENTS_TABLE, current_keys)
