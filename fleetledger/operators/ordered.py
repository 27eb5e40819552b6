"""Row numbers, running totals and exact quantiles for groups of any size.

A plain window sorts each group in a single task. Here the rows are range-partitioned on the group key
*and* the sort columns, so a skewed group spans many partitions (slices). Windows run within a slice, and
the offset from preceding slices is joined in from a summary with one row per group and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetledger.operators.joins import lookup
from fleetledger.scratch import checkpoint_in_order, materialize

_SLICE_COLUMN = "_slice"
_GLOBAL_GROUP_COLUMN = "_whole_table"


@dataclass(frozen=True)
class SortedGroups:
    """Grouped, range-partitioned rows that support order-dependent columns. See :func:`sort_groups`."""

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN, _GLOBAL_GROUP_COLUMN)

    def where(self, condition: Column | str) -> SortedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def with_row_number(
        self, output_col: str, group_size: str | None = None
    ) -> SortedGroups:
        """Add a 1-based row number within each group, and optionally the group size."""
        return self.with_running_total(output_col, F.lit(1), group_size)

    def with_running_total(
        self, output_col: str, weight: Column, total: str | None = None
    ) -> SortedGroups:
        """Add the inclusive running total of a non-null ``weight``, and optionally the group total."""
        new_columns = {
            output_col: F.sum(weight).over(
                self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
            )
        }
        if total:
            new_columns[total] = F.sum(weight).over(
                _with_unbounded_frame(self._within_slice())
            )

        group_window = self._across_slices()
        slice_totals = self._per_slice(F.sum(weight).alias("_sum")).withColumns(
            {
                "_before": F.sum("_sum").over(
                    group_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "_total": F.sum("_sum").over(_with_unbounded_frame(group_window)),
                "_slices": F.count("*").over(_with_unbounded_frame(group_window)),
            }
        )
        new_columns[output_col] += F.coalesce("_before", F.lit(0))
        if total:
            new_columns[total] = F.coalesce("_total", new_columns[total])
        return self._with_carry(slice_totals.where("_slices > 1"), new_columns)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, _SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(_SLICE_COLUMN)

    def _per_slice(self, aggregate: Column) -> DataFrame:
        return self.sliced.groupBy(*self.key, _SLICE_COLUMN).agg(aggregate)

    def _with_carry(
        self, offsets: DataFrame, new_columns: Mapping[str, Column]
    ) -> SortedGroups:
        # Safe to broadcast: only a slice's first and last groups can cross a boundary, so at most two rows per slice.
        join_key = [*self.key, _SLICE_COLUMN]
        joined = lookup(self.sliced, F.broadcast(offsets), join_key, "left")
        temp_columns = [column for column in offsets.columns if column not in join_key]
        return replace(
            self, sliced=joined.withColumns(dict(new_columns)).drop(*temp_columns)
        )


def sort_groups(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> SortedGroups:
    """Sort each ``key`` group ascending by ``order``, nulls first. An empty key means a single group.

    ``order`` should be unique within a group, since tied rows land in the same partition.
    """
    partitioned = df.repartitionByRange(*key, *order).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    if not key:
        partitioned = partitioned.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(True))
        key = [_GLOBAL_GROUP_COLUMN]
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    return SortedGroups(materialize(partitioned), key, order)


def numbered(
    df: DataFrame, key: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group."""
    if key:
        return sort_groups(df, key, order).with_row_number(output_col).rows()
    return _number_rows_by_sort(df, order, output_col, materialize)


def sort_with_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers and preserve the partition order, so writers do not need to sort again."""
    return _number_rows_by_sort(df, order, output_col, checkpoint_in_order)


def with_sort_positions(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add each row's sort position. Materialize the result before calling :func:`positions_to_row_numbers`."""
    return sorted_df.withColumns(
        {
            _SLICE_COLUMN: F.spark_partition_id(),
            output_col: F.monotonically_increasing_id(),
        }
    )


def positions_to_row_numbers(
    df: DataFrame, key: Sequence[str], position_col: str
) -> DataFrame:
    """Convert positions from :func:`with_sort_positions` to 1-based row numbers per ``key``.

    The sort must leave each key's rows contiguous. Positions are consecutive within a slice, so one offset
    per group and slice is enough and no row-level window is needed.
    """
    slice_stats = df.groupBy(*key, _SLICE_COLUMN).agg(
        F.count("*").alias("_rows"), F.max(position_col).alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*key).orderBy(_SLICE_COLUMN))
    offsets = slice_stats.select(
        *key, _SLICE_COLUMN, (running_count - F.col("_last")).alias("_shift")
    )
    # Without a key there is only one offset per slice, which is small enough to broadcast.
    joined = lookup(
        df, offsets if key else F.broadcast(offsets), [*key, _SLICE_COLUMN], "left"
    )
    return joined.withColumn(
        position_col, F.col(position_col) + F.zeroifnull("_shift")
    ).drop(_SLICE_COLUMN, "_shift")


def interpolated_quantile(
    value: Column, row_number: Column, group_size: Column, quantile: float
) -> Column:
    """Return an aggregate for the exact quantile, given each row's 1-based ``row_number`` by ascending value.

    Only the two rows around the target position have nonzero weight, so this is a sum with a constant-size
    buffer, whereas ``percentile`` would hold all of a group's values in memory.
    """
    distance = F.abs((group_size - 1) * Decimal(str(quantile)) - (row_number - 1))
    return F.sum(F.when(distance < 1, value * (1 - distance)))


def _number_rows_by_sort(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Derive global row numbers from sort positions, avoiding the extra shuffle of a window."""
    return positions_to_row_numbers(
        materialize_fn(with_sort_positions(df.orderBy(*order), output_col)),
        [],
        output_col,
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
