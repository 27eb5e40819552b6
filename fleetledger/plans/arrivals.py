"""Track the records and files a job has consumed, so that late-arriving data is detected exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.joins import build_key_filter, lookup
from fleetledger.plans.quarantine import LATE_RECORDS_TABLE, RejectSummary, quarantine
from fleetledger.plans.runs import RunBatch
from fleetledger.scratch import materialize_and_count
from fleetledger.sinks.store import Store
from fleetledger.sources.tables import empty_table

_RECORDS_SCHEMA = "run_id bigint, word bigint, bits bigint"
_FILES_SCHEMA = (
    "run_id bigint, folder string, file_path string, size bigint, modified timestamp"
)
_FILE_IDENTITY_COLUMNS = ["file_path", "size", "modified"]
_BITMAP_KEY = ["run_id", "word"]


class ConsumedRecords:
    """Tracks the record ids that ``job`` has loaded or quarantined, in the table ``<job>_consumed_records``.

    The table is a bitmap with one row per run and block of 64 consecutive ids. It is exact regardless of
    arrival order, much smaller than the records when ids are dense, and one short row per record at worst.
    """

    def __init__(self, store: Store, job: str):
        self._store = store
        self._table = f"{job}_consumed_records"

    def add(self, records: DataFrame, batch: RunBatch) -> None:
        """Mark the records of ``batch`` as consumed, in the transaction that loads it. Empty runs get a zero word."""
        placeholders = batch.table(self._store.spark).selectExpr(
            "run_id", "0L AS word", "0L AS bits"
        )
        bitmap = (
            _to_bitmap_rows(batch.select(records))
            .union(placeholders)
            .groupBy(*_BITMAP_KEY)
            .agg(F.bit_or("bits").alias("bits"))
        )
        self._store.append(self._table, bitmap)

    def numbered_on(self, records: DataFrame) -> DataFrame:
        """Offset record ids, which start at 1 within each run, by the run's highest consumed id."""
        max_consumed_id = F.expr(
            "max(IF(bits = 0, 0, 64 * word + len(bin(bits)) - 1)) AS last"
        )
        with_offsets = lookup(
            records,
            self._read().groupBy("run_id").agg(max_consumed_id),
            ["run_id"],
            "left",
        )
        return with_offsets.withColumn(
            "record_id", F.col("record_id") + F.zeroifnull("last")
        ).drop("last")

    def quarantine_late(
        self,
        records: DataFrame,
        runs: DataFrame,
        watermark: int | None,
        strict: bool = False,
    ) -> RejectSummary:
        """Quarantine unconsumed records of runs up to ``watermark``, which the job will not reload.

        Each record is quarantined once, with its full payload. Records of a run that was never loaded and
        is not in ``runs`` are ignored.
        """
        if watermark is None:
            return RejectSummary()
        past_records = records.where(F.col("run_id") <= watermark)
        consumed = build_key_filter(past_records.select("run_id"))(self._read())
        combined = _to_bitmap_rows(past_records).unionByName(
            consumed.withColumnRenamed("bits", "known"), allowMissingColumns=True
        )
        new_bits = F.expr("bit_or(bits) & ~zeroifnull(bit_or(known)) AS bits")
        unconsumed = combined.groupBy(*_BITMAP_KEY).agg(new_bits).where("bits != 0")
        if unconsumed.isEmpty():
            return RejectSummary()

        known_runs = consumed.select("run_id").union(runs.select("run_id")).distinct()
        unconsumed, count = materialize_and_count(
            lookup(unconsumed, known_runs, ["run_id"], "left_semi")
        )
        if not count:
            return RejectSummary()
        late_records = lookup(
            past_records.withColumn("word", _bitmap_word_index()),
            unconsumed,
            _BITMAP_KEY,
        ).where(F.col("bits").bitwiseAND(_bitmap_bit_mask()) != 0)
        rejects = late_records.select(
            "run_id",
            "record_id",
            "uuid",
            F.to_json(F.struct(*records.columns)).alias("text"),
        )
        with self._store.transaction():
            self._store.append(self._table, unconsumed)
            return quarantine(self._store, LATE_RECORDS_TABLE, rejects, strict)

    def _read(self) -> DataFrame:
        return _read_or_empty(self._store, self._table, _RECORDS_SCHEMA)


class ConsumedFiles:
    """Tracks the inbox files that have been loaded or quarantined, with their run, in ``consumed_files``.

    A file is identified by its path, size and modification time, so a rewrite is detected even if the size
    is unchanged. A file that is only touched also counts as modified.
    """

    TABLE = "consumed_files"

    def __init__(self, store: Store):
        self._store = store

    def news(self, listing: DataFrame) -> DataFrame:
        """Return the new or modified files in ``listing`` (folder, file_path, size, modified).

        ``changed`` is true if another version of the file was consumed. ``run_id`` is the run of the file's
        folder, if that folder has been loaded.
        """
        consumed = _read_or_empty(self._store, self.TABLE, _FILES_SCHEMA)
        return (
            lookup(listing, consumed, _FILE_IDENTITY_COLUMNS, "left_anti")
            .join(
                consumed.selectExpr("file_path", "true AS changed").distinct(),
                "file_path",
                "left",
            )
            .join(consumed.select("folder", "run_id").distinct(), "folder", "left")
            .fillna({"changed": False})
        )

    def rewritten(self, listing: DataFrame) -> DataFrame:
        """Return the files in ``listing`` modified since they were consumed, with their ``run_id`` and ``folder``."""
        consumed = _read_or_empty(self._store, self.TABLE, _FILES_SCHEMA)
        file_runs = consumed.select("file_path", "run_id", "folder").distinct()
        return lookup(listing, consumed, _FILE_IDENTITY_COLUMNS, "left_anti").join(
            file_runs, "file_path"
        )

    def add(self, files: DataFrame) -> None:
        self._store.append(
            self.TABLE, files.select("run_id", "folder", *_FILE_IDENTITY_COLUMNS)
        )


def _read_or_empty(store: Store, table: str, schema: str) -> DataFrame:
    return store.read(table) if store.parts(table) else empty_table(store.spark, schema)


def _bitmap_word_index() -> Column:
    return F.shiftright("record_id", 6)


def _bitmap_bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(record_id & 63))")


def _to_bitmap_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "run_id", _bitmap_word_index().alias("word"), _bitmap_bit_mask().alias("bits")
    )
