"""Hash-bucketed, copy-on-write tables. An update reads and rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import latest_per_key
from fleetledger.scratch import materialize_with_metrics, scratch_scope
from fleetledger.sinks.files import get_write_parallelism
from fleetledger.sinks.store import Store

_SLICE, _INCOMING = "_slice", "_incoming"


@dataclass(frozen=True)
class BucketedTable:
    """A table with one directory per hash bucket of ``key``, or of ``bucket_by``, a subset of the key columns.

    Unless ``buckets`` is given, a new table gets one bucket per shuffle partition. The count is fixed at creation.
    """

    store: Store
    name: str
    key: Sequence[str]
    _: KW_ONLY
    bucket_by: Sequence[str] = ()
    buckets: int | None = None

    def exists(self) -> bool:
        return self.name in self.store.tables()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or semi-join it to ``matching`` and scan only the relevant buckets.

        ``matching`` must include the bucket columns, and its column types must match the table's.
        """
        if matching is None:
            return self.store.read(self.name)
        bucket_ids = {
            row[0]
            for row in matching.select(self._bucket(matching)).distinct().collect()
        }
        parts = [
            part for part in self.store.parts(self.name) if part.label in bucket_ids
        ]
        return lookup(
            self.store.read_parts(self.name, parts),
            matching,
            matching.columns,
            "left_semi",
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count."""
        with self.store.transaction():
            self.store.truncate(self.name)
            return self._write(self._gathered(df))

    def update(
        self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Rewrite the buckets affected by ``changes`` with the result of ``merge(existing, changes)``.

        Every row returned by ``merge`` must belong to one of those buckets. Returns the row count of ``changes``.
        """
        bucket_ids = F.collect_set(self._bucket(changes))
        with scratch_scope(), self.store.transaction():
            changes, metrics = materialize_with_metrics(
                changes, changed=F.count("*"), buckets=bucket_ids
            )
            if affected_buckets := set(metrics["buckets"]):
                parts = self.store.drop_parts(
                    self.name, lambda part: part.label in affected_buckets
                )
                self._write(
                    self._gathered(
                        merge(self.store.read_parts(self.name, parts), changes),
                        len(affected_buckets),
                    )
                )
        return metrics["changed"]

    def delete(self, keys: DataFrame) -> None:
        if self.exists():
            self.update(
                keys,
                lambda existing, keys_to_delete: lookup(
                    existing, keys_to_delete, self.key, "left_anti"
                ),
            )

    def _bucket_count(self, df: DataFrame) -> int:
        return (
            self.store.mark(f"{self.name} buckets")
            or self.buckets
            or get_write_parallelism(df)
        )

    def _hash_into(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by or self.key), F.lit(num_buckets))

    def _bucket(self, df: DataFrame) -> Column:
        return self._hash_into(self._bucket_count(df)).cast("string")

    def _gathered(
        self, df: DataFrame, num_affected_buckets: int | None = None
    ) -> DataFrame:
        """Rebalance by bucket to avoid a file per task per bucket. With few buckets, slice each over several tasks."""
        num_buckets = self._bucket_count(df)
        num_slices = num_buckets * max(
            get_write_parallelism(df) // (num_affected_buckets or num_buckets), 1
        )
        return df.withColumn(_SLICE, self._hash_into(num_slices)).hint(
            "rebalance", _SLICE
        )

    def _write(self, rebalanced_df: DataFrame) -> int:
        self.store.set_mark(f"{self.name} buckets", self._bucket_count(rebalanced_df))
        return self.store.append(
            self.name, rebalanced_df.drop(_SLICE), self._bucket(rebalanced_df)
        )


@dataclass(frozen=True)
class KeyedTable(BucketedTable):
    """A table that keeps the row with the highest ``version`` per ``key``. Ties go to the most recent upsert."""

    version: Sequence[str] = ()

    def upsert(self, df: DataFrame) -> int:
        """Upsert ``df``, which must have one row per key, and return its row count."""
        if not self.store.parts(self.name):
            return self.replace(df)
        return self.update(
            df,
            lambda existing, incoming: existing.withColumn(
                _INCOMING, F.lit(0)
            ).unionByName(incoming.withColumn(_INCOMING, F.lit(1))),
        )

    def _write(self, rebalanced_df: DataFrame) -> int:
        if _INCOMING in rebalanced_df.columns:
            # All rows for a key are in the same slice, so deduplication needs no extra shuffle.
            rebalanced_df = latest_per_key(
                rebalanced_df, [_SLICE, *self.key], [*self.version, _INCOMING]
            ).drop(_INCOMING)
        return super()._write(rebalanced_df)
