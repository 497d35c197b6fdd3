"""Sweep-line totals over intervals, without exploding each interval into days or months.

Time is an integer in the ``point`` column: a day, a month or an age. An interval adds its weight
at its start point and subtracts it at its end point. These deltas are aggregated per point before
any window function runs, so a window partition holds at most one row per point regardless of how
many intervals a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from subtally.functions.columns import ColumnOrName, as_column, alias_columns


def compute_running_totals(
    changes: DataFrame, keys: Sequence[str], **deltas: ColumnOrName
) -> DataFrame:
    """Compute the running total of each delta per key, ordered by ``point``.

    For each delta, ``<name>`` is the total including that point and ``<name>_before`` excludes it.
    """
    per_point = changes.groupBy(*keys, "point").agg(
        *(coalesce(F.sum(delta), lit(0)).alias(name) for name, delta in deltas.items())
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("point")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name in deltas:
        totals[name] = F.sum(name).over(running_window)
        totals[f"{name}_before"] = totals[name] - col(name)
    return per_point.select(*keys, "point", *alias_columns(**totals))


def compute_interval_totals(
    intervals: DataFrame,
    keys: Sequence[str],
    opens: Column,
    closes: Column,
    **weights: ColumnOrName,
) -> DataFrame:
    """Compute running totals of the active interval count (``intervals``) and of each weight.

    Intervals are half-open, ``[opens, closes)``. A null ``closes`` means the interval never ends.
    """
    endpoints = array(
        struct(*alias_columns(point=opens, sign=lit(1))),
        struct(*alias_columns(point=closes, sign=lit(-1))),
    )
    boundary_events = (
        intervals.where(closes.isNull() | (opens < closes))
        .select(*keys, *alias_columns(**weights), inline(endpoints))
        .where(col("point").isNotNull())
    )
    is_start = col("sign") > 0
    signed_weights = {
        name: when(is_start, col(name)).otherwise(-col(name)) for name in weights
    }
    return compute_running_totals(
        boundary_events, keys, intervals="sign", **signed_weights
    )


def running_total_delta(name: str) -> Column:
    """Return the change in the running total ``name`` at the current point."""
    return col(name) - col(f"{name}_before")


def presence_delta() -> Column:
    """Return 1 when a key's active interval count leaves zero, -1 when it drops to zero, else 0."""
    return (col("intervals") > 0).cast("int") - (col("intervals_before") > 0).cast(
        "int"
    )


def compute_distinct_interval_totals(
    intervals: DataFrame,
    keys: Sequence[str],
    distinct_col: str,
    opens: Column,
    closes: Column,
    **weights: ColumnOrName,
) -> DataFrame:
    """Compute interval totals plus ``members``, the exact distinct count of ``distinct_col``."""
    per_member = compute_interval_totals(
        intervals, [distinct_col, *keys], opens, closes, **weights
    )
    deltas = {name: running_total_delta(name) for name in ("intervals", *weights)}
    return compute_running_totals(per_member, keys, members=presence_delta(), **deltas)


def forward_fill_points(
    totals: DataFrame, keys: Sequence[str], last_point: Column | int
) -> DataFrame:
    """Forward-fill each row until its key's next row, up to and including ``last_point``."""
    point = col("point")
    last_point = as_column(last_point)
    next_point = lead(point).over(Window.partitionBy(*keys).orderBy(point))
    return (
        totals.where(point <= last_point)
        .withColumn("_until", least(next_point - 1, last_point))
        .withColumn("point", explode(sequence(point, "_until")))
        .drop("_until")
    )
