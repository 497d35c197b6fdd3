"""Retention and lifetime value by signup cohort.

A customer's cohort is the month of their earliest subscription. They are retained at month h if
any of their subscriptions is active h months after their own first start. Retention uses dates
only and ignores status, and a reactivated customer counts as retained again.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.functions.dates import (
    is_active_at,
    instant,
    last_complete_month,
    month_number,
    month_of,
    plus_months,
)
from subtally.functions.money import to_money, percent, ratio
from subtally.metrics.revenue import monthly_revenue
from subtally.operators.intervals import (
    forward_fill_points,
    compute_interval_totals,
    presence_delta,
    compute_running_totals,
)
from subtally.operators.joins import skew_safe_join, union_by_name

RETENTION_HORIZONS = (1, 3, 6, 12)
HEATMAP_HORIZONS = (0, *RETENTION_HORIZONS)


def get_first_starts(subscriptions: DataFrame) -> DataFrame:
    """Return one row per ``customer_id`` with its ``first_start`` and ``cohort``."""
    first_start = F.min("started_at")
    return subscriptions.groupBy("customer_id").agg(
        *alias_columns(first_start=first_start, cohort=month_of(first_start))
    )


def signup_cohorts(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's cohort, first start and cohort size."""
    customer_cohorts = get_first_starts(subscriptions)
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    # Safe to broadcast: one row per calendar month, regardless of the number of customers.
    return skew_safe_join(customer_cohorts, broadcast(cohort_sizes), "cohort").select(
        "customer_id",
        *alias_columns(cohort_month="cohort", started_at="first_start"),
        "cohort_size",
    )


def cohort_retention(
    subscriptions: DataFrame, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Compute the percentage of each cohort retained at each horizon, as ``pct_m<months>`` columns.

    Future horizons are evaluated like any other, so open-ended subscriptions count as retained.
    """
    return _aggregate_by_cohort(
        subscriptions, {months: _retained_pct(months) for months in horizons}
    )


def mature_cohort_retention(
    subscriptions: DataFrame,
    as_of: datetime,
    horizons: Sequence[int] = HEATMAP_HORIZONS,
) -> DataFrame:
    """Compute ``cohort_retention``, with null for horizons the whole cohort has not yet reached."""

    def retained_pct_if_mature(months: int) -> Column:
        is_mature = F.max(plus_months("first_start", months)) <= instant(as_of)
        return when(is_mature, _retained_pct(months))

    return _aggregate_by_cohort(
        subscriptions, {months: retained_pct_if_mature(months) for months in horizons}
    )


def cohort_retention_matrix(
    subscriptions: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute retention by cohort, country and age in months, up to the last complete month."""
    countries = customers.select(col("id").alias("customer_id"), "country")
    customer_cohorts = get_first_starts(subscriptions).join(
        countries, "customer_id", "left"
    )
    group_keys = ["cohort", "country"]
    interval_totals = compute_interval_totals(
        skew_safe_join(subscriptions, customer_cohorts, "customer_id"),
        ["customer_id", *group_keys],
        opens=_first_age_on_or_after("started_at"),
        closes=_first_age_on_or_after("cancelled_at"),
    )
    deltas = union_by_name(
        [
            customer_cohorts.select(
                *group_keys, *alias_columns(point=lit(0), joins=lit(1))
            ),
            interval_totals.select(
                *group_keys, "point", presence_delta().alias("returns")
            ),
        ]
    )
    running_totals = compute_running_totals(
        deltas, group_keys, cohort_size="joins", retained="returns"
    )
    return forward_fill_points(
        running_totals, group_keys, _max_cohort_age(as_of)
    ).select(
        *group_keys,
        col("point").alias("months_since"),
        "cohort_size",
        "retained",
        percent("retained", "cohort_size", places=1).alias("retention_pct"),
    )


def cohort_ltv_curve(
    subscriptions: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute revenue, cumulative revenue and per-customer LTV by cohort age in calendar months."""
    customer_cohorts = get_first_starts(subscriptions)
    revenue = monthly_revenue(
        payments.where(col("processed_at") < instant(as_of)), "customer_id"
    )
    age = greatest(month_number("month") - month_number("cohort"), lit(0))
    deltas = union_by_name(
        [
            customer_cohorts.select(
                "cohort", *alias_columns(point=lit(0), joins=lit(1))
            ),
            skew_safe_join(revenue, customer_cohorts, "customer_id").select(
                "cohort", age.alias("point"), "revenue"
            ),
        ]
    )
    running_totals = compute_running_totals(
        deltas, ["cohort"], cohort_size="joins", cumulative="revenue"
    )
    previous_cumulative = lag("cumulative").over(
        Window.partitionBy("cohort").orderBy("point")
    )
    return forward_fill_points(
        running_totals, ["cohort"], _max_cohort_age(as_of)
    ).select(
        "cohort",
        *alias_columns(
            months_since="point",
            cohort_size="cohort_size",
            revenue=to_money(col("cumulative") - to_money(previous_cumulative)),
            cumulative_revenue=to_money("cumulative"),
            ltv=ratio("cumulative", "cohort_size"),
        ),
    )


def _aggregate_by_cohort(
    subscriptions: DataFrame, horizon_exprs: dict[int, Column]
) -> DataFrame:
    """Aggregate by cohort, using one flag per customer and horizon to avoid distinct counts."""
    retention_flags = (
        bool_or(is_active_at(plus_months("first_start", months))).alias(
            f"retained_{months}"
        )
        for months in horizon_exprs
    )
    return (
        skew_safe_join(subscriptions, get_first_starts(subscriptions), "customer_id")
        .groupBy("customer_id", "cohort", "first_start")
        .agg(*retention_flags)
        .groupBy("cohort")
        .agg(
            count("*").alias("cohort_size"),
            *(expr.alias(f"pct_m{months}") for months, expr in horizon_exprs.items()),
        )
        .orderBy("cohort")
    )


def _retained_pct(months: int) -> Column:
    return percent(count_if(f"retained_{months}"), count("*"), places=1)


def _first_age_on_or_after(timestamp_column: str) -> Column:
    """Return the smallest month offset from ``first_start`` that is at or after the timestamp."""
    months = month_number(timestamp_column) - month_number("first_start")
    return months + (plus_months("first_start", months) < col(timestamp_column)).cast(
        "int"
    )


def _max_cohort_age(as_of: datetime) -> Column:
    return last_complete_month(as_of) - month_number("cohort")
