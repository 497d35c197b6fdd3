"""Point-in-time metrics at the start of each day or month, priced at the plan in effect then.

These reports use dates only and ignore status. They are computed from the points at which a
customer's subscriptions change, so cost scales with the number of subscriptions, not their length.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.functions.dates import (
    day_number_at,
    first_day_on_or_after,
    first_month_on_or_after,
    last_complete_month,
    month_number_to_date,
    month_number,
)
from subtally.functions.money import to_money, annual_to_monthly, percent, ratio
from subtally.metrics.plan_history import plan_segments
from subtally.metrics.pricing import with_annual_value
from subtally.operators.intervals import (
    forward_fill_points,
    compute_interval_totals,
    running_total_delta,
    compute_distinct_interval_totals,
    presence_delta,
    compute_running_totals,
)
from subtally.operators.joins import union_by_name


def priced_segments(
    subscriptions: DataFrame, plans: DataFrame, events: DataFrame
) -> DataFrame:
    """Return ``plan_segments`` with their annual value, excluding segments with an unknown plan."""
    return with_annual_value(plan_segments(subscriptions, plans, events), plans)


def month_start_levels(segments: DataFrame, key: str) -> DataFrame:
    """Return the segment count and annual ``value`` per key at each month start they change."""
    opens = first_month_on_or_after("valid_from")
    closes = first_month_on_or_after("valid_to")
    return compute_interval_totals(segments, [key], opens, closes, value="annual_value")


def daily_mrr(
    subscriptions: DataFrame, plans: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return subscriptions, distinct customers and MRR per plan at each midnight to ``as_of``."""
    plan_totals = compute_distinct_interval_totals(
        priced_segments(subscriptions, plans, events),
        ["plan"],
        "customer_id",
        opens=first_day_on_or_after("valid_from"),
        closes=first_day_on_or_after("valid_to"),
        value="annual_value",
    )
    daily_totals = forward_fill_points(
        plan_totals, ["plan"], day_number_at(as_of)
    ).where(col("intervals") > 0)
    return daily_totals.select(
        *alias_columns(
            day=date_from_unix_date("point"),
            plan="plan",
            subscriptions="intervals",
            customers="members",
            mrr=annual_to_monthly("value"),
        )
    )


def mrr_bridge(
    subscriptions: DataFrame, plans: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconcile opening to closing MRR for each complete month, classifying changes per customer.

    An increase from zero is new MRR the first time and reactivation afterwards. A decrease to zero
    is churn. Any other change is expansion or contraction.
    """
    previous_value = col("value_before")
    current_value = col("value")
    delta = running_total_delta("value")
    customer_window = Window.partitionBy("customer_id").orderBy("point")
    changes = month_start_levels(
        priced_segments(subscriptions, plans, events), "customer_id"
    ).withColumn("has_paid", bool_or(previous_value != 0).over(customer_window))
    is_retained = (previous_value != 0) & (current_value != 0)
    movements = {
        "new_mrr": when(~col("has_paid"), delta),
        "reactivation_mrr": when(col("has_paid") & (previous_value == 0), delta),
        "expansion_mrr": when(is_retained & (delta > 0), delta),
        "contraction_mrr": when(is_retained & (delta < 0), -delta),
        "churned_mrr": when(current_value == 0, -delta),
    }
    return _complete_month_totals(
        changes, subscriptions, as_of, mrr=delta, **movements
    ).select(
        "month",
        annual_to_monthly("mrr_before").alias("opening_mrr"),
        *(
            annual_to_monthly(running_total_delta(name)).alias(name)
            for name in movements
        ),
        annual_to_monthly("mrr").alias("closing_mrr"),
    )


def gross_revenue_retention(bridge: DataFrame) -> DataFrame:
    """Compute the share of each month's opening MRR retained, excluding gains, from ``mrr_bridge``.

    ``quick_ratio`` is MRR gained divided by MRR lost, and is null in a month with no losses.
    """
    opening_mrr = col("opening_mrr")
    gained_mrr = to_money(
        col("new_mrr") + col("reactivation_mrr") + col("expansion_mrr")
    )
    lost_mrr = to_money(col("contraction_mrr") + col("churned_mrr"))
    return bridge.select(
        "month",
        opening_mrr,
        *alias_columns(
            gained_mrr=gained_mrr,
            lost_mrr=lost_mrr,
            grr_pct=percent(opening_mrr - lost_mrr, opening_mrr, places=1),
            quick_ratio=ratio(gained_mrr, lost_mrr),
        ),
    )


def period_nrr(
    subscriptions: DataFrame, plans: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute net revenue retention of each complete month's opening customers.

    Closing MRR is measured at the start of the next month. It includes upgrades and additional
    subscriptions, so the percentage can exceed 100.
    """
    changes = month_start_levels(
        priced_segments(subscriptions, plans, events), "customer_id"
    )
    monthly_totals = _complete_month_totals(
        changes,
        subscriptions,
        as_of,
        customers=presence_delta(),
        mrr=running_total_delta("value"),
        from_newcomers=when(col("intervals_before") == 0, col("value")),
    )
    closing_value = col("mrr") - running_total_delta("from_newcomers")
    return monthly_totals.where(col("customers_before") > 0).select(
        "month",
        *alias_columns(
            opening_mrr=annual_to_monthly("mrr_before"),
            closing_mrr=annual_to_monthly(closing_value),
            nrr_pct=percent(closing_value, "mrr_before", places=1),
        ),
    )


def opening_base_churn(subscriptions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the share of each complete month's opening customers lost by the next month start."""
    opens = first_month_on_or_after("started_at")
    closes = first_month_on_or_after("cancelled_at")
    monthly_totals = _complete_month_totals(
        compute_interval_totals(subscriptions, ["customer_id"], opens, closes),
        subscriptions,
        as_of,
        customers=presence_delta(),
        departures=(presence_delta() < 0).cast("int"),
    )
    opening_count = col("customers_before")
    churned_count = running_total_delta("departures")
    return monthly_totals.where(opening_count > 0).select(
        "month",
        *alias_columns(
            opening=opening_count,
            lost=churned_count,
            churn_rate_pct=percent(churned_count, opening_count, places=2),
        ),
    )


def _complete_month_totals(
    changes: DataFrame, subscriptions: DataFrame, as_of: datetime, **deltas: Column
) -> DataFrame:
    """Compute overall running totals per month, from the first start to the last complete month.

    A change observed at the start of a month is attributed to the previous month.
    """
    shifted_changes = changes.select(
        (col("point") - 1).alias("point"), *alias_columns(**deltas)
    )
    last_month = lit(last_complete_month(as_of))
    calendar = (
        subscriptions.agg(month_number(F.min("started_at")).alias("first"))
        .where(col("first") <= last_month)
        .select(
            explode(sequence("first", last_month)).alias("point"),
            lit(1).alias("listed"),
        )
    )
    totals = compute_running_totals(
        union_by_name([shifted_changes, calendar]),
        [],
        **{n: n for n in ("listed", *deltas)},
    )
    calendar_totals = totals.where(running_total_delta("listed") > 0)
    return calendar_totals.withColumn("month", month_number_to_date("point")).orderBy(
        "month"
    )
