"""Dunning for overdue invoices, and metrics on payment speed and refunds."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
    upper,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.functions.dates import instant, month_of, plus_days, whole_days_between
from subtally.functions.money import to_money, money_sum, percent, ratio
from subtally.metrics.revenue import has_failed, has_succeeded
from subtally.operators.joins import skew_safe_join
from subtally.operators.sieve import apply_bloom_filter

# Payment is retried for this many days after an invoice is created.
RETRY_WINDOW_DAYS = 12

# Escalation thresholds, in days overdue on the customer's oldest outstanding invoice.
FINAL_NOTICE_DAYS = 30
WRITE_OFF_DAYS = 90


def retry_deadline_at() -> Column:
    """Return the timestamp at which an invoice's retry window ends and it becomes overdue."""
    return plus_days("created_at", RETRY_WINDOW_DAYS)


def dunning_queue(
    invoices: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the overdue balance per customer and currency, with a dunning ``step`` based on age.

    An invoice is included only if its stored status is unpaid and it still has a balance after the
    payments up to ``as_of``, so no reminder is sent for an invoice that either table shows as paid.
    """
    as_of_ts = instant(as_of)
    overdue = invoices.where(
        (col("status") == "unpaid") & (retry_deadline_at() <= as_of_ts)
    )
    overdue = overdue.withColumnRenamed("id", "invoice_id")
    attempt_stats = (
        apply_bloom_filter(
            payments.where(col("processed_at") <= as_of_ts), overdue, "invoice_id"
        )
        .groupBy("invoice_id")
        .agg(
            *alias_columns(
                collected=money_sum("amount", where=has_succeeded()),
                failures=count_if(has_failed()),
                attempted_at=F.max("processed_at"),
            )
        )
    )
    balance = col("amount") - to_money("collected")
    days_overdue = col("days_overdue")
    dunning_step = (
        when(days_overdue >= WRITE_OFF_DAYS, "write_off")
        .when(days_overdue >= FINAL_NOTICE_DAYS, "final_notice")
        .otherwise("reminder")
    )
    return (
        overdue.join(attempt_stats, "invoice_id", "left")
        .where(balance > 0)
        .groupBy("customer_id", upper("currency").alias("currency"))
        .agg(
            *alias_columns(
                overdue_invoices=count("*"),
                overdue_amount=money_sum(balance),
                days_overdue=whole_days_between(F.min(retry_deadline_at()), as_of_ts),
                failed_attempts=coalesce(F.sum("failures"), lit(0)),
                last_attempt_at=F.max("attempted_at"),
            )
        )
        .withColumn("step", dunning_step)
    )


def collection_performance(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate collections, refunds and days to pay by month, currency and payment method.

    ``refund_pct`` is the refunded share of the total charged. ``days_to_pay`` is the mean number
    of calendar days from an invoice to a succeeded payment. Payments without an invoice are
    excluded, since they have no currency.
    """
    invoice_details = invoices.select(
        *alias_columns(
            invoice_id="id", currency=upper("currency"), issued_on=to_date("created_at")
        )
    )
    is_collected = has_succeeded()
    is_refunded = col("status") == "refunded"
    collected = money_sum("amount", where=is_collected)
    refunded = money_sum("amount", where=is_refunded)
    total_days_to_pay = F.sum(when(is_collected, datediff("processed_at", "issued_on")))
    return (
        skew_safe_join(
            payments.where(is_collected | is_refunded), invoice_details, "invoice_id"
        )
        .groupBy(month_of("processed_at").alias("month"), "currency", "payment_method")
        .agg(
            *alias_columns(
                total_payments=count_if(is_collected),
                collected=collected,
                refunds=count_if(is_refunded),
                refunded=refunded,
                refund_pct=percent(refunded, collected + refunded, places=2),
                days_to_pay=ratio(total_days_to_pay, count_if(is_collected), places=1),
            )
        )
    )
