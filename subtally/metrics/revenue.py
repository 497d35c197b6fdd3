"""Collected revenue by customer and country.

Only succeeded payments count. Failed and refunded payments are excluded rather than subtracted.
Unless a report states otherwise, amounts are summed regardless of invoice currency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    upper,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.functions.dates import month_of
from subtally.functions.money import to_money, money_sum, percent, ratio
from subtally.metrics.pricing import with_plan
from subtally.operators.joins import skew_safe_join
from subtally.operators.ordered import GroupSum, OrderedGroups, RunningSum

_CUBE_KEY = ("currency", "level", "month", "country", "plan")


def has_succeeded() -> Column:
    """Return whether a payment attempt succeeded."""
    return col("status") == "succeeded"


def has_failed() -> Column:
    """Return whether a payment attempt failed. Refunded payments do not count as failed."""
    return col("status") == "failed"


def filter_succeeded_payments(payments: DataFrame) -> DataFrame:
    """Return succeeded payments, the only ones that count as revenue."""
    return payments.where(has_succeeded())


def customer_revenue(payments: DataFrame) -> DataFrame:
    """Aggregate succeeded payments to one row per ``customer_id``.

    Join to this instead of raw payments to avoid skew from customers with many payments.
    """
    return (
        filter_succeeded_payments(payments)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                lifetime_revenue=money_sum("amount"),
                total_payments=count("*"),
                first_payment_at=F.min("processed_at"),
                last_payment_at=F.max("processed_at"),
            )
        )
    )


def paying_customers(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Return customers who have paid, joined to their ``customer_revenue``."""
    return customers.join(
        customer_revenue(payments).withColumnRenamed("customer_id", "id"), "id"
    )


def with_country(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's country exactly as stored, dropping rows with an unknown ``customer_id``.

    To avoid skew, pass aggregates such as ``monthly_revenue``, which have few rows per customer.
    """
    countries = customers.select(col("id").alias("customer_id"), "country")
    return rows.join(countries, "customer_id")


def monthly_revenue(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Count and sum succeeded payments by month and any additional ``group_cols``."""
    return (
        filter_succeeded_payments(payments)
        .groupBy(month_of("processed_at").alias("month"), *group_cols)
        .agg(*alias_columns(total_payments=count("*"), revenue=money_sum("amount")))
    )


def revenue_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll ``monthly_revenue`` up to a coarser grain."""
    return alias_columns(
        total_payments=F.sum("total_payments"), revenue=money_sum("revenue")
    )


def revenue_by_country(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Return revenue, payments and paying customers per country, highest revenue first.

    Customers with a null country form their own group.
    """
    return (
        paying_customers(customers, payments)
        .groupBy("country")
        .agg(
            *alias_columns(
                customers=count("*"),
                total_payments=F.sum("total_payments"),
                total_revenue=money_sum("lifetime_revenue"),
            )
        )
        .withColumn("avg_payment", ratio("total_revenue", "total_payments"))
        .withColumn("revenue_per_customer", ratio("total_revenue", "customers"))
        .orderBy(desc("total_revenue"), asc_nulls_last("country"))
    )


def top_customers_by_country(
    customers: DataFrame, payments: DataFrame, n: int = 20
) -> DataFrame:
    """Return each country's top ``n`` customers by revenue, with their share of its total."""
    payers = paying_customers(customers, payments)
    country_totals = payers.groupBy("country").agg(
        F.sum("lifetime_revenue").alias("market_revenue")
    )
    rank_window = Window.partitionBy("country").orderBy(desc("lifetime_revenue"), "id")
    # Spark also applies this limit before the shuffle, so no task gets all of a country's rows.
    top_customers = payers.withColumn("position", row_number().over(rank_window)).where(
        col("position") <= n
    )
    share = percent("lifetime_revenue", "market_revenue", places=2).alias("share_pct")
    return skew_safe_join(top_customers, country_totals, "country").select(
        "country", "position", "id", "name", "lifetime_revenue", share
    )


def revenue_concentration(payments: DataFrame) -> DataFrame:
    """Rank all paying customers by revenue and add the cumulative share of the total."""
    payers = customer_revenue(payments).select("customer_id", "lifetime_revenue")
    ranked = OrderedGroups.of(
        payers, [], [-col("lifetime_revenue"), "customer_id"]
    ).scan(
        position=RunningSum(1),
        cumulative=RunningSum("lifetime_revenue"),
        total=GroupSum("lifetime_revenue"),
    )
    return ranked.rows.select(
        "customer_id",
        "position",
        "lifetime_revenue",
        *alias_columns(
            cumulative_revenue=to_money("cumulative"),
            cumulative_pct=percent("cumulative", "total", places=6),
        ),
    )


def revenue_cube(
    payments: DataFrame,
    invoices: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Cube revenue and exact paying customer counts by month, country and plan, per currency.

    ``level`` is a grouping ID bitmask: 4 if month is rolled up, 2 for country and 1 for plan.
    """
    invoice_lookup = invoices.select(
        col("id").alias("invoice_id"),
        "subscription_id",
        upper("currency").alias("currency"),
    )
    plan_names = with_plan(subscriptions, plans).select(
        col("id").alias("subscription_id"), "plan"
    )
    # IDs and timestamps compress poorly, so keep them out of later shuffles: resolve each invoice's
    # subscription to its plan before joining to payments, and truncate payment times to the month.
    enriched_payments = skew_safe_join(
        payments.withColumn("processed_at", month_of("processed_at")),
        skew_safe_join(invoice_lookup, plan_names, "subscription_id"),
        "invoice_id",
    )
    per_customer = with_country(
        monthly_revenue(enriched_payments, "currency", "plan", "customer_id"), customers
    )

    # Each customer has one country, so distinct counts are additive across countries. Only month
    # and plan need cubing at customer grain, which needs no shuffle after the join on customer.
    # Country is rolled up afterwards, on the small result.
    per_country = (
        per_customer.withColumn("level", lit(0))
        .transform(_add_rollup_rows, "month", 4)
        .transform(_add_rollup_rows, "plan", 1)
        .groupBy("customer_id", *_CUBE_KEY)
        .agg(*revenue_rollup_aggregates())
        .groupBy(*_CUBE_KEY)
        .agg(*revenue_rollup_aggregates(), count("*").alias("customers"))
    )
    return (
        per_country.transform(_add_rollup_rows, "country", 2)
        .groupBy(*_CUBE_KEY)
        .agg(*revenue_rollup_aggregates(), F.sum("customers").alias("customers"))
        .select(*_CUBE_KEY, "total_payments", "customers", "revenue")
    )


def _add_rollup_rows(rows: DataFrame, column: str, level: int) -> DataFrame:
    """Add a rollup copy of each row, with ``column`` null and ``level`` added to its bitmask."""
    is_total = col("_is_total")
    return (
        rows.withColumn("_is_total", explode(lit([False, True])))
        .withColumn("level", col("level") + is_total.cast("int") * level)
        .withColumn(column, when(~is_total, col(column)))
        .drop("_is_total")
    )
