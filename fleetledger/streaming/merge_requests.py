"""Streaming jobs over fetched merge requests.

Each job returns its running query. ``every`` is the trigger interval; if unset, the job processes all available
input and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.approvals import APPROVERS_UNAVAILABLE, format_approvers
from fleetledger.functions.dates import leading_date, month_of
from fleetledger.plans.merge_requests.report import (
    MERGE_REQUEST_KEY,
    get_latest_fetches,
    with_project_path,
)
from fleetledger.sinks.keyed_table import KeyedTable
from fleetledger.sinks.store import Store
from fleetledger.streaming.batches import start_foreach_batch
from fleetledger.streaming.live_counts import update_member_counts


def live_requests(store: Store) -> KeyedTable:
    return KeyedTable(store, "live_requests", MERGE_REQUEST_KEY, version=["fetched_at"])


def month_counts(store: Store) -> KeyedTable:
    return KeyedTable(store, "month_counts", ["project_id", "month", "state"])


def answered_fetches(store: Store) -> KeyedTable:
    return KeyedTable(store, "answered_fetches", [*MERGE_REQUEST_KEY, "fetched_at"])


def keep_requests(
    fetches: DataFrame, projects: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each merge request's latest fetch into :func:`live_requests`, ignoring older fetches that arrive late."""
    table = live_requests(store)

    def process_batch(batch_df: DataFrame) -> None:
        table.upsert(
            with_project_path(get_latest_fetches(batch_df), projects).select(
                *MERGE_REQUEST_KEY,
                "project",
                "fetched_at",
                month_of(F.col("created_at")).alias("month"),
                "title",
                "state",
                F.col("author.username").alias("author"),
                *(
                    leading_date(F.col(field)).alias(field)
                    for field in ("created_at", "merged_at")
                ),
                F.col("merged_by.username").alias("merged_by"),
            )
        )

    return start_foreach_batch(fetches, store, table.name, process_batch, every)


def count_by_month(
    fetches: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`month_counts` per project, month and state, adjusting the counts when a request changes state."""
    requests_table = KeyedTable(
        store, "counted_requests", MERGE_REQUEST_KEY, version=["fetched_at"]
    )
    counts_table = month_counts(store)
    states_df = fetches.select(
        *MERGE_REQUEST_KEY,
        "fetched_at",
        month_of(F.col("created_at")).alias("month"),
        "state",
    )

    def process_batch(batch_df: DataFrame) -> None:
        update_member_counts(requests_table, batch_df, counts_table, "mr_count")

    return start_foreach_batch(
        states_df, store, counts_table.name, process_batch, every
    )


def pair_with_answers(
    fetches: DataFrame,
    approvals: DataFrame,
    store: Store,
    every: str | None = None,
    within_minutes: int = 10,
) -> StreamingQuery:
    """Maintain :func:`answered_fetches`, joining each fetch to the next approvals response within ``within_minutes``.

    A stream-stream outer join requires a watermark, which drops late rows and withholds the most recent
    unmatched ones. Instead, both streams are stored in a single events table. Each fetch is written
    immediately, even if unmatched, and updated when later batches contain events for its merge request.
    A batch reads only the buckets of its own merge requests.
    """
    table = answered_fetches(store)
    tolerance_micros = within_minutes * 60_000_000
    events_table = KeyedTable(
        store,
        "fetch_events",
        [*MERGE_REQUEST_KEY, "micros", "is_answer"],
        bucket_by=MERGE_REQUEST_KEY,
    )
    micros = F.unix_micros("fetched_at").alias("micros")
    events_df = fetches.select(
        *MERGE_REQUEST_KEY,
        micros,
        F.lit(False).alias("is_answer"),
        F.col("state").alias("text"),
    ).union(
        approvals.select(
            *MERGE_REQUEST_KEY,
            micros,
            F.lit(True),
            format_approvers(F.col("approved_by")),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        events_table.upsert(batch_df.distinct())
        min_micros, max_micros = (
            batch_df.agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
            .fillna(0)
            .first()
        )
        affected_df = events_table.read(
            matching=batch_df.select(*MERGE_REQUEST_KEY).distinct()
        )
        in_range_df = affected_df.where(
            F.col("micros").between(
                min_micros - tolerance_micros, max_micros + tolerance_micros
            )
        )
        table.upsert(
            _match_first_approvals(
                in_range_df.where(F.col("is_answer") | (F.col("micros") <= max_micros)),
                tolerance_micros,
            )
        )

    return start_foreach_batch(events_df, store, table.name, process_batch, every)


def _match_first_approvals(events_df: DataFrame, tolerance_micros: int) -> DataFrame:
    """Match each fetch to the next approvals response: a forward as-of join using a window instead of a range join.

    Events are grouped into time bins of ``tolerance_micros``. Each response is also copied to the preceding bin,
    so a fetch only needs to search its own bin.
    """
    time_bin = F.floor(F.col("micros") / tolerance_micros)
    binned_df = events_df.withColumn(
        "slot",
        F.explode(F.sequence(time_bin - F.col("is_answer").cast("int"), time_bin)),
    )
    descending_window = Window.partitionBy(*MERGE_REQUEST_KEY, "slot").orderBy(
        F.desc("micros")
    )
    next_response = F.min(F.when(F.col("is_answer"), F.struct("micros", "text"))).over(
        descending_window
    )
    fetches_df = binned_df.withColumn("answer", next_response).where("NOT is_answer")
    matched_response = F.when(
        F.col("answer.micros") - F.col("micros") <= tolerance_micros, F.col("answer")
    )
    return fetches_df.select(
        *MERGE_REQUEST_KEY,
        F.timestamp_micros("micros").alias("fetched_at"),
        F.col("text").alias("state"),
        F.timestamp_micros(matched_response["micros"]).alias("answered_at"),
        F.coalesce(matched_response["text"], F.lit(APPROVERS_UNAVAILABLE)).alias(
            "approved_by"
        ),
    )
