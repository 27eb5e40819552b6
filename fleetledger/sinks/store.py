"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet does not support updates, and overwriting a directory while a job reads it loses data. Each
write therefore goes to a new folder under ``data/``, and a numbered commit file under ``commits/`` then lists
the folders that make up each table. A job that stops before writing its commit file has no visible effect.
A store supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetledger.filesystem import HadoopFolder, ManagedFolder
from fleetledger.sinks.files import write_and_count
from fleetledger.sources.tables import empty_table

_LABEL = "label"

# Parts that an application has written and may therefore delete, keyed by (application ID, store URI).
_WRITTEN: dict[tuple[str, str], dict[str, tuple[ManagedFolder, str]]] = defaultdict(
    dict
)


class TablePart(NamedTuple):
    """One data folder of a table. Partitioned writes set ``label``; other writes set the row count ``rows``."""

    folder: str
    rows: int | None = None
    label: str | None = None


class Store:
    """Transactional store for the tables under ``root``. Writes are only allowed inside :meth:`transaction`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = HadoopFolder(spark, root)
        self._commit = 0
        self._state: dict[str, dict] = {"tables": {}, "marks": {}}
        self._writing = False
        self._written_here = _WRITTEN[spark.sparkContext.applicationId, self._root.uri]

    def tables(self) -> list[str]:
        return sorted(self._view()["tables"])

    def parts(self, table: str) -> list[TablePart]:
        """Return the table's parts, oldest first, or an empty list if the table does not exist."""
        return [
            TablePart(*part)
            for part in self._view()["tables"].get(table, {}).get("parts", [])
        ]

    def read(self, table: str) -> DataFrame:
        """Read the table as of the latest commit, including uncommitted writes when inside a transaction."""
        return self.read_parts(table, self.parts(table))

    def read_parts(self, table: str, parts: Sequence[TablePart]) -> DataFrame:
        """Read the given parts of a table exactly as they were written."""
        schema = StructType.fromJson(self._definition(table)["schema"])
        paths = [self._root.path(part.folder) for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def read_files(self, table: str) -> DataFrame:
        """Read all of a table's data files in storage, including those it no longer references."""
        folders = [
            name
            for name in self._root.subfolders("data")
            if name.rpartition("-")[0] == f"data/{table}"
        ]
        empty_df = self.read_parts(table, [])
        reader = self.spark.read.schema(empty_df.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self._root.path, folders)) if folders else empty_df

    def mark(self, name: str) -> Any:
        """Return a progress marker, such as the last loaded run, or None if it was never set."""
        return self._view()["marks"].get(name)

    def path(self, name: str) -> str:
        """Return a path under the store root for data that must stay with the tables, such as a stream checkpoint."""
        return self._root.path(name)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes and progress markers when the block exits, or roll them back if it raises.

        A nested transaction joins the outer one. Data replaced by a commit is retained until
        the next commit so that in-flight readers can finish.
        """
        if self._writing:
            yield
            return
        committed_state = json.dumps(self._view())
        previous_live_folders = self._live_folders()
        self._writing = True
        try:
            yield
            if json.dumps(self._state) == committed_state:
                return
            self._root.publish_text(
                _commit_file_path(self._commit + 1), json.dumps(self._state)
            )
            self._commit += 1
        except BaseException:
            self._state = json.loads(committed_state)
            raise
        finally:
            self._writing = False
        self.purge(set(self._written_here) - previous_live_folders)

    def replace(self, table: str, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may be derived from it, and return the row count."""
        row_count, parts = self._write(table, rows, None)
        self._define(table, rows, parts)
        return row_count

    def append(self, table: str, rows: DataFrame, label: Column | None = None) -> int:
        """Append ``rows``, creating the table if it does not exist, and return the number of rows written.

        If ``label`` is given, the write is partitioned by it, so each value's part can be dropped independently.
        """
        existing_parts = self.parts(table)
        if existing_parts and rows.dtypes != self.read_parts(table, []).dtypes:
            raise ValueError(f"the rows do not have the columns of table {table!r}")
        row_count, parts = self._write(table, rows, label)
        self._define(table, rows, existing_parts + parts)
        return row_count

    def drop_parts(
        self, table: str, predicate: Callable[[TablePart], bool]
    ) -> list[TablePart]:
        """Remove and return the parts that match ``predicate``, without rewriting the others."""
        dropped_parts = [part for part in self.parts(table) if predicate(part)]
        if dropped_parts:
            self._draft()["tables"][table]["parts"] = [
                part for part in self.parts(table) if not predicate(part)
            ]
        return dropped_parts

    def truncate(self, table: str) -> None:
        self.drop_parts(table, lambda part: True)

    def set_mark(self, name: str, value: Any) -> None:
        self._draft()["marks"][name] = value

    def purge(self, folders: Iterable[str]) -> None:
        """Delete the given ``folders`` if this application wrote them and no table references them.

        Folders written by earlier applications are never deleted; :meth:`retired_folders` lists them.
        """
        if self._writing:
            return
        for name in self._written_here.keys() & (set(folders) - self._live_folders()):
            folder, subfolder = self._written_here.pop(name)
            folder.delete(subfolder)

    def retired_folders(self) -> list[str]:
        """List the folders that no table references. They are safe to delete while no job is running."""
        live_folders = self._live_folders()
        live_parents = {name.rpartition("/")[0] for name in live_folders}
        orphaned_paths = []
        for name in self._root.subfolders("data"):
            candidates = self._root.subfolders(name) if name in live_parents else [name]
            orphaned_paths += [
                self._root.path(candidate)
                for candidate in candidates
                if candidate not in live_folders
            ]
        return orphaned_paths

    def _live_folders(self) -> set[str]:
        return {
            part[0]
            for table in self._view()["tables"].values()
            for part in table["parts"]
        }

    def _write(
        self, table: str, rows: DataFrame, label: Column | None
    ) -> tuple[int, list[TablePart]]:
        self._draft()
        folder = ManagedFolder(self.spark, self._root.path("data"), table)
        relative_path = f"data/{folder.name}"
        if label is None:
            row_count = write_and_count(rows, lambda df: df.write.parquet(folder.root))
            self._written_here[relative_path] = (folder, ".")
            return row_count, (
                [TablePart(relative_path, rows=row_count)] if row_count else []
            )
        labelled_df = rows.withColumn(_LABEL, label)
        row_count = write_and_count(
            labelled_df, lambda df: df.write.partitionBy(_LABEL).parquet(folder.root)
        )
        parts = [
            TablePart(child, label=child.rpartition("=")[2])
            for child in self._root.subfolders(relative_path)
        ]
        self._written_here.update(
            {part.folder: (folder, f"{_LABEL}={part.label}") for part in parts}
        )
        return row_count, parts

    def _define(self, table: str, rows: DataFrame, parts: list[TablePart]) -> None:
        self._draft()["tables"][table] = {
            "schema": rows.schema.jsonValue(),
            "parts": parts,
        }

    def _definition(self, table: str) -> dict:
        tables = self._view()["tables"]
        if table not in tables:
            raise KeyError(f"no table {table!r} in {self._root.root}")
        return tables[table]

    def _draft(self) -> dict[str, dict]:
        if not self._writing:
            raise RuntimeError("a store can only be changed inside transaction()")
        return self._state

    def _view(self) -> dict[str, dict]:
        if not self._writing:
            latest_commit = self._newest_commit()
            if latest_commit != self._commit:
                self._commit, self._state = latest_commit, json.loads(
                    self._root.read_text(_commit_file_path(latest_commit))
                )
        return self._state

    def _newest_commit(self) -> int:
        """Find the latest commit number. Numbers are contiguous, so exponential search avoids a directory listing."""
        latest_commit, step = self._commit, 1
        while step:
            if self._root.exists(_commit_file_path(latest_commit + step)):
                latest_commit = latest_commit + step
                step = step * 2
            else:
                step //= 2
        return latest_commit


def _commit_file_path(number: int) -> str:
    return f"commits/{number:010d}.json"
