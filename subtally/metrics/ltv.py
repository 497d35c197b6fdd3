"""Lifetime value (LTV), measured as each customer's revenue to date."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    to_date,
)

from subtally.functions.columns import alias_columns
from subtally.functions.dates import instant, whole_days_between
from subtally.functions.money import to_money, divide_round_half_up, ratio
from subtally.metrics.pricing import with_plan
from subtally.metrics.recurring import DAYS_PER_MONTH
from subtally.metrics.revenue import customer_revenue
from subtally.operators.joins import skew_safe_join


def with_lifetime_revenue(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join ``customer_revenue`` to customers, defaulting revenue and payment count to 0."""
    revenue = customer_revenue(payments).withColumnRenamed("customer_id", "id")
    return customers.join(revenue, "id", "left").withColumns(
        {
            "lifetime_revenue": to_money("lifetime_revenue"),
            "total_payments": coalesce("total_payments", lit(0)),
        }
    )


def ltv_per_customer(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Return exactly one row per customer with revenue, payment count and first and last payment."""
    return with_lifetime_revenue(customers.select("id"), payments)


def customer_ltv(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    payments: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each subscription with its tenure and its customer's total lifetime revenue.

    Do not sum this report. A customer's revenue is repeated on each of their subscriptions, and
    subscriptions that differ only by id collapse into one row, with revenue multiplied by their count.
    """
    grouped_subscriptions = (
        with_plan(subscriptions, plans)
        .groupBy(
            col("customer_id").alias("id"),
            "plan",
            "billing_cycle",
            "status",
            "started_at",
            "cancelled_at",
        )
        .agg(count("*").alias("copies"))
    )
    tenure_days = whole_days_between(
        "started_at", coalesce("cancelled_at", instant(as_of))
    )
    return skew_safe_join(
        grouped_subscriptions, with_lifetime_revenue(customers, payments), "id"
    ).select(
        "id",
        "name",
        "country",
        "plan",
        "billing_cycle",
        "status",
        *alias_columns(
            start_date=to_date("started_at"),
            end_date=to_date("cancelled_at"),
            lifetime_revenue=to_money(col("lifetime_revenue") * col("copies")),
            total_payments=col("total_payments") * col("copies"),
            months_as_customer=ratio(tenure_days, DAYS_PER_MONTH, places=1),
        ),
    )


def top_ltv(ltv: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` rows of ``customer_ltv`` by revenue, with their rank in ``position``.

    Ties are common, so the remaining columns act as tie-breakers to keep the result deterministic.
    """
    sort_keys = [
        desc("lifetime_revenue"),
        "id",
        "start_date",
        "plan",
        "billing_cycle",
        "status",
        asc_nulls_last("end_date"),
        "total_payments",
        "months_as_customer",
    ]
    position = row_number().over(Window.orderBy(*sort_keys)).alias("position")
    return ltv.orderBy(*sort_keys).limit(n).select(position, "*")


def average_top_ltv(top_customers: DataFrame) -> DataFrame:
    """Return one row with the mean ``top_ltv`` revenue rounded to a whole number, or 0 if empty."""
    mean_revenue = divide_round_half_up(F.sum("lifetime_revenue"), count("*"))
    return top_customers.agg(coalesce(mean_revenue, lit(0)).alias("ltv"))
