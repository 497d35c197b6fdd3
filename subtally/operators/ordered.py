"""Skew-safe window functions over ordered groups.

A plain window sends each group to one task, which stalls a job when a single reseller holds a
third of the rows. Here, oversized groups are range-partitioned into consecutive slices. The window
runs per slice, and each slice is then joined to one row of carry-over values from the other slices.
Normal-sized groups are not split and still need only one shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from subtally.functions.columns import ColumnOrName, as_column
from subtally.operators.joins import null_safe_join
from subtally.operators.skew import find_hot_keys, get_shuffle_partitions
from subtally.session import checkpoint

# Slices are hash-partitioned across tasks; using several per task evens out hash collisions.
_SLICES_PER_TASK = 4
_SLICE_COL = "_slice"
_UNSLICED_ID = -1


class MergeableWindowFunction(ABC):
    """A window function that can be computed by merging partial results from consecutive slices."""

    def __init__(self, value: ColumnOrName | int):
        self.value = as_column(value)

    @abstractmethod
    def within_slice(self, window: WindowSpec) -> Column:
        """Evaluate the function over the rows of a single slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a slice that the other slices depend on."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the ordered slice summaries of its group."""

    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the slice-local result and the carry-over value into the group-level result."""
        return coalesce(local, carry)


class RunningSum(MergeableWindowFunction):
    """Cumulative sum of a non-null value, including the current row."""

    def within_slice(self, window):
        return F.sum(self.value).over(_frame_through_current_row(window))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carried(self, summary, slice_window):
        return F.sum(summary).over(_frame_before_current_row(slice_window))

    def combine(self, local, carry):
        return local + coalesce(carry, lit(0))


class GroupSum(RunningSum):
    """Sum of a non-null value over the whole group."""

    def within_slice(self, window):
        return F.sum(self.value).over(_unbounded_frame(window))

    def carried(self, summary, slice_window):
        return F.sum(summary).over(_unbounded_frame(slice_window)) - summary


class PrecedingMax(MergeableWindowFunction):
    """Maximum value before the current row; null for the first row."""

    def within_slice(self, window):
        return F.max(self.value).over(_frame_before_current_row(window))

    def summary(self, sort_key):
        return F.max(self.value)

    def carried(self, summary, slice_window):
        return F.max(summary).over(_frame_before_current_row(slice_window))

    def combine(self, local, carry):
        return greatest(local, carry)


class FirstValue(MergeableWindowFunction):
    """Value from the group's first row. The input must be non-null, e.g. a struct."""

    def within_slice(self, window):
        return first(self.value).over(_frame_through_current_row(window))

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def carried(self, summary, slice_window):
        return first(summary).over(_frame_through_current_row(slice_window))

    def combine(self, local, carry):
        return coalesce(carry, local)


class LastNonNull(MergeableWindowFunction):
    """Last non-null value up to and including the current row (forward fill)."""

    def within_slice(self, window):
        return last(self.value, ignorenulls=True).over(
            _frame_through_current_row(window)
        )

    def summary(self, sort_key):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary, slice_window):
        return last(summary, ignorenulls=True).over(
            _frame_before_current_row(slice_window)
        )


class Lag(MergeableWindowFunction):
    """Previous row's value; null for the first row. The input must be non-null, e.g. a struct."""

    def within_slice(self, window):
        return lag(self.value).over(window)

    def summary(self, sort_key):
        return max_by(self.value, sort_key)

    def carried(self, summary, slice_window):
        return lag(summary).over(slice_window)


class Lead(MergeableWindowFunction):
    """Next row's value; null for the last row. The input must be non-null, e.g. a struct."""

    def within_slice(self, window):
        return lead(self.value).over(window)

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def carried(self, summary, slice_window):
        return lead(summary).over(slice_window)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted ascending. Successive scans share one shuffle and one sort."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[ColumnOrName]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Group rows by ``keys``, or into a single group if empty. ``order_by`` must have no ties.

        Eagerly estimates group sizes and checkpoints the rows of oversized groups.
        """
        is_oversized = _oversized_group_condition(df, keys)
        if is_oversized is None:
            return cls(df, keys, order_by)
        num_slices = get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK
        partitioned_df = df.where(is_oversized).repartitionByRange(
            num_slices, *keys, *order_by
        )
        # Range boundaries are non-deterministic, so checkpoint to keep each row's slice ID stable.
        sliced_df = checkpoint(
            partitioned_df.withColumn(_SLICE_COL, spark_partition_id())
        )
        unsliced_df = df.where(~is_oversized).withColumn(_SLICE_COL, lit(_UNSLICED_ID))
        return cls(unsliced_df.unionByName(sliced_df), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COL)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent scans see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **functions: MergeableWindowFunction) -> OrderedGroups:
        """Evaluate each window function and add its result as a new column."""
        is_sliced = _SLICE_COL in self._rows.columns
        partition_cols = [*self._keys, _SLICE_COL] if is_sliced else self._keys
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {
                name: function.within_slice(window)
                for name, function in functions.items()
            }
        )
        if is_sliced:
            df = null_safe_join(df, self._carried(functions), partition_cols, "left")
            combined_cols = {
                name: function.combine(col(name), col("_carried")[name])
                for name, function in functions.items()
            }
            df = df.withColumns(combined_cols).drop("_carried")
        return replace(self, _rows=df)

    def _carried(self, functions: dict[str, MergeableWindowFunction]) -> DataFrame:
        sort_key = struct(*self._order)
        summaries_df = (
            self._rows.where(col(_SLICE_COL) != _UNSLICED_ID)
            .groupBy(*self._keys, _SLICE_COL)
            .agg(
                *(
                    function.summary(sort_key).alias(name)
                    for name, function in functions.items()
                )
            )
        )
        group_window = Window.partitionBy(*self._keys)
        carry_cols = [
            function.carried(col(name), group_window.orderBy(_SLICE_COL)).alias(name)
            for name, function in functions.items()
        ]
        carry_df = summaries_df.select(
            *self._keys,
            _SLICE_COL,
            struct(*carry_cols).alias("_carried"),
            count("*").over(group_window).alias("_slices"),
        )
        # Only the first and last group of a range partition can span partitions, so the broadcast
        # holds at most two rows per slice, regardless of data size.
        return broadcast(carry_df.where(col("_slices") > 1).drop("_slices"))


def _oversized_group_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate covering every group too large for one task, or None if there are none."""
    if not keys:
        return lit(True)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return None
    return lit(True) if hot_keys.has_more else hot_keys.is_listed


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
