"""Reconciliation checks between tables, and between tables and billing rules."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_date, when

from subtally.billing.plan_changes import prorated_days, proration_amount
from subtally.billing.receivables import not_void
from subtally.functions.columns import alias_columns, truncating_div
from subtally.functions.dates import (
    MICROS_PER_SECOND,
    is_active_at,
    instant,
    micros_between,
)
from subtally.functions.json_text import json_number_field
from subtally.functions.money import to_money, money_sum, annual_to_monthly
from subtally.metrics.movement import PLAN_CHANGE_TYPES
from subtally.metrics.pricing import is_active, with_annual_value, with_old_and_new_plan
from subtally.metrics.revenue import has_succeeded, filter_succeeded_payments
from subtally.operators.joins import flag_matches, union_by_name
from subtally.operators.ordered import OrderedGroups, Lag
from subtally.operators.sieve import apply_bloom_filter
from subtally.schema import MONEY_TOTAL


def reconcile_churn_events(subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Return customers whose cancelled subscription count differs from their churn event count."""
    cancelled = subscriptions.where(col("status") == "cancelled").select(
        "customer_id", "status"
    )
    churn_events = events.where(col("event_type") == "churn").select(
        "customer_id", "event_type"
    )
    return (
        union_by_name([cancelled, churn_events])
        .groupBy("customer_id")
        .agg(
            *alias_columns(cancelled=count("status"), churn_events=count("event_type"))
        )
        .withColumn("difference", col("cancelled") - col("churn_events"))
        .where(col("difference") != 0)
    )


def reactivated_without_active(
    events: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return customers who have a reactivation event but no active subscription."""
    active_customers = subscriptions.where(is_active()).select("customer_id").distinct()
    return (
        events.where(col("event_type") == "reactivate")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                reactivations=count("*"), last_reactivated_at=F.max("occurred_at")
            )
        )
        .join(active_customers, "customer_id", "left_anti")
    )


def future_cancellations(subscriptions: DataFrame, as_of: datetime) -> DataFrame:
    """Return subscriptions whose cancellation is dated after ``as_of``."""
    return subscriptions.where(col("cancelled_at") > instant(as_of)).select(
        "id", "customer_id", "status", "started_at", "cancelled_at"
    )


def reconcile_mrr(
    subscriptions: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    """Break down the difference between status-based and date-based MRR, using current plans.

    Returns one row per status and ``timing`` at ``as_of``. For example, a paused subscription
    within its date range counts toward date-based MRR but not status-based MRR.
    """
    as_of_ts = instant(as_of)
    timing = (
        when(is_active_at(as_of_ts), "running")
        .when(col("started_at") > as_of_ts, "not_started")
        .otherwise("ended")
    )
    arr_by_status = money_sum("annual_value", where=is_active())
    arr_by_dates = money_sum("annual_value", where=is_active_at(as_of_ts))
    return (
        with_annual_value(subscriptions, plans)
        .groupBy("status", timing.alias("timing"))
        .agg(
            *alias_columns(
                subscriptions=count("*"),
                mrr_by_status=annual_to_monthly(arr_by_status),
                mrr_by_dates=annual_to_monthly(arr_by_dates),
                difference=annual_to_monthly(arr_by_dates - arr_by_status),
            )
        )
    )


def reconcile_billing_periods(schedule: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the billing schedule periods that do not have exactly one non-void invoice.

    ``finding`` is 'missed' if there is no invoice, 'voided' if all invoices are void (a billing
    run does not reissue them), and 'billed_twice' if there are multiple non-void invoices.
    """
    period_key = ["subscription_id", "period_start", "period_end"]
    scheduled = schedule.select(*period_key, col("amount").alias("price"))
    is_non_void = col("status") != "void"
    non_void_count = col("invoices")
    finding = (
        when(non_void_count > 1, "billed_twice")
        .when(col("raised") > 0, "voided")
        .otherwise("missed")
    )
    return (
        union_by_name([scheduled, invoices.select(*period_key, "status", "amount")])
        .groupBy(period_key)
        .agg(
            *alias_columns(
                amount_due=F.max("price"),
                raised=count("status"),
                invoices=count_if(is_non_void),
                amount_billed=money_sum("amount", where=is_non_void),
            )
        )
        .where(col("amount_due").isNotNull() & (non_void_count != 1))
        .select(
            *period_key,
            "amount_due",
            "invoices",
            "amount_billed",
            finding.alias("finding"),
        )
    )


def reconcile_invoice_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return invoices whose status or customer conflicts with their payments, with a ``finding``."""
    payment_totals = payments.groupBy("invoice_id").agg(
        *alias_columns(
            received=money_sum("amount", where=has_succeeded()),
            lowest_payer=F.min("customer_id"),
            highest_payer=F.max("customer_id"),
        )
    )
    status = col("status")
    amount = col("amount")
    collected = to_money("received")
    customer_id = col("customer_id")
    has_other_payer = (col("lowest_payer") != customer_id) | (
        col("highest_payer") != customer_id
    )
    finding = (
        when((status == "void") & (collected != 0), "void_collected")
        .when((status == "unpaid") & (collected != 0), "unpaid_collected")
        .when((status == "paid") & (amount > 0) & (collected == 0), "paid_nothing")
        .when((status == "paid") & (collected < amount), "paid_short")
        .when((status == "paid") & (collected > amount), "paid_over")
        .when(has_other_payer, "wrong_customer")
    )
    return (
        invoices.withColumnRenamed("id", "invoice_id")
        .join(payment_totals, "invoice_id", "left")
        .select(
            "invoice_id",
            customer_id,
            status,
            amount,
            *alias_columns(
                collected=collected,
                difference=to_money(collected - amount),
                finding=finding,
            ),
        )
        .where(col("finding").isNotNull())
    )


def reconcile_prorations(
    events: DataFrame, plans: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Check that each plan change's logged proration matches the expected amount and was invoiced."""
    changes = events.where(col("event_type").isin(*PLAN_CHANGE_TYPES))
    prorations = with_old_and_new_plan(changes, plans, how="inner").select(
        "customer_id",
        *alias_columns(
            event_id="id",
            days=prorated_days("occurred_at"),
            expected=proration_amount("occurred_at"),
            logged=json_number_field("metadata", "proration", MONEY_TOTAL),
            period_start=to_date("occurred_at"),
            amount=F.abs(proration_amount("occurred_at")),
        ),
    )
    billed_amount = to_money("amount").alias("amount")
    invoice_keys = not_void(invoices).select(
        "customer_id", "period_start", billed_amount
    )
    expected = col("expected")
    return flag_matches(
        prorations,
        apply_bloom_filter(invoice_keys, prorations, invoice_keys.columns).distinct(),
        "is_billed",
    ).select(
        "event_id",
        "customer_id",
        "days",
        expected,
        "logged",
        *alias_columns(
            logged_ok=expected.eqNullSafe(col("logged")),
            invoiced=(expected == 0) | col("is_billed"),
        ),
    )


def duplicate_charges(payments: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Return succeeded payments within ``within_seconds`` after one with the same invoice and amount."""
    charges = filter_succeeded_payments(payments).drop("status", "payment_method")
    with_previous = OrderedGroups.of(
        charges, ["invoice_id", "amount"], ["processed_at", "id"]
    ).scan(previous=Lag(struct("id", "processed_at")))
    gap_micros = micros_between("previous.processed_at", "processed_at")
    return with_previous.rows.where(
        gap_micros <= within_seconds * MICROS_PER_SECOND
    ).select(
        "id",
        col("previous.id").alias("previous_id"),
        "invoice_id",
        "customer_id",
        "amount",
        "processed_at",
        truncating_div(gap_micros, MICROS_PER_SECOND).alias("gap_seconds"),
    )
