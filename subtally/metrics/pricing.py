"""Subscription values at the list prices in the plan catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, date_trunc, lit, when

from subtally.functions.columns import alias_columns
from subtally.functions.dates import month_of
from subtally.functions.money import ratio
from subtally.operators.joins import skew_safe_join
from subtally.schema import MONEY_TOTAL

# The number of subscriptions that each row represents in pre-aggregated data.
SUBSCRIPTION_COUNT_COL = "_tally"


def with_plan(
    df: DataFrame, plans: DataFrame, prefix: str = "", how: str = "inner"
) -> DataFrame:
    """Add the name (as ``plan``) and the prices of the plan in ``<prefix>plan_id``.

    The new columns use the same prefix. An inner join drops rows with an unknown plan.
    """
    rename_map = {"id": "plan_id", "name": "plan"}
    columns = (column for column in plans.columns if column != "max_seats")
    plan_lookup = plans.selectExpr(
        [f"`{c}` AS `{prefix}{rename_map.get(c, c)}`" for c in columns]
    )
    return skew_safe_join(df, plan_lookup, f"{prefix}plan_id", how)


def with_old_and_new_plan(
    df: DataFrame, plans: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply ``with_plan`` to both ``old_plan_id`` and ``new_plan_id``."""
    return with_plan(with_plan(df, plans, "old_", how), plans, "new_", how)


def list_price_change() -> Column:
    """Return the new monthly price minus the old one. Requires ``with_old_and_new_plan``."""
    return col("new_price_monthly") - col("old_price_monthly")


def is_active() -> Column:
    """Return whether the status is active (not paused or trialing), regardless of dates."""
    return col("status") == "active"


def preaggregate_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Count subscriptions by plan, billing cycle, status, start month and cancellation month.

    The count is stored in ``SUBSCRIPTION_COUNT_COL``. Monthly reports that do not depend on the
    customer give the same results from this aggregate as from the full table.
    """
    month_columns = (
        date_trunc("month", column).alias(column)
        for column in ("started_at", "cancelled_at")
    )
    grouped = subscriptions.groupBy(
        "plan_id", "billing_cycle", "status", *month_columns
    )
    return grouped.agg(count("*").alias(SUBSCRIPTION_COUNT_COL))


def subscription_weight(subscriptions: DataFrame) -> Column:
    """Return the number of subscriptions per row: 1, unless the input is pre-aggregated."""
    return (
        col(SUBSCRIPTION_COUNT_COL)
        if SUBSCRIPTION_COUNT_COL in subscriptions.columns
        else lit(1)
    )


def with_annual_value(
    subscriptions: DataFrame, plans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``with_plan`` columns and ``annual_value``, exactly 12 times the monthly value."""
    annual_value = when(
        col("billing_cycle") == "annual", col("price_annual")
    ).otherwise(col("price_monthly") * 12)
    return with_plan(subscriptions, plans, how=how).withColumn(
        "annual_value",
        (annual_value * subscription_weight(subscriptions)).cast(MONEY_TOTAL),
    )


def subscription_values(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Price every subscription at its current plan, regardless of status."""
    return with_annual_value(subscriptions, plans).select(
        *subscriptions.columns,
        "plan",
        "price_monthly",
        "price_annual",
        *alias_columns(
            monthly_value=ratio("annual_value", 12, places=6),
            annual_value="annual_value",
            start_month=month_of("started_at"),
            cancel_month=month_of("cancelled_at"),
            is_active=is_active(),
        ),
    )


def active_subscriptions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return ``subscription_values`` for active subscriptions only."""
    return subscription_values(subscriptions.where(is_active()), plans)
