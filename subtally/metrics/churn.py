"""Churn rates and reasons, plan transitions, survival curves and trial conversion."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    posexplode,
    product,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.functions.dates import instant, month_of, whole_days_between
from subtally.functions.json_text import json_string_field
from subtally.functions.money import to_money, money_sum, percent
from subtally.metrics.movement import PLAN_CHANGE_TYPES
from subtally.metrics.pricing import (
    subscription_weight,
    with_old_and_new_plan,
    with_plan,
)
from subtally.metrics.revenue import filter_succeeded_payments
from subtally.operators.joins import flag_matches


def monthly_churn(subscriptions: DataFrame) -> DataFrame:
    """Compute cancellations as a percentage of the same month's new subscriptions.

    Months with no new subscriptions are omitted, and the rate can exceed 100.
    ``opening_base_churn`` divides by the customers at risk instead.
    """
    event_months = array(month_of("started_at"), month_of("cancelled_at"))
    new_count, churned_count = (
        F.sum(when(col("end") == pos, col("held")).otherwise(0)) for pos in (0, 1)
    )
    exploded_months = posexplode(event_months).alias("end", "month")
    return (
        subscriptions.select(
            exploded_months, subscription_weight(subscriptions).alias("held")
        )
        .groupBy("month")
        .agg(*alias_columns(new_subs=new_count, churned=churned_count))
        .where(col("new_subs") > 0)
        .withColumn("churn_rate_pct", percent("churned", "new_subs", places=2))
        .orderBy("month")
    )


def churn_by_reason(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Aggregate churn events by month, plan and metadata ``reason`` ('unknown' if missing)."""
    reason = coalesce(json_string_field("metadata", "reason"), lit("unknown"))
    churn_events = events.where(col("event_type") == "churn").select(
        "customer_id",
        *alias_columns(
            month=month_of("occurred_at"), plan_id="old_plan_id", reason=reason
        )
    )
    return (
        with_plan(churn_events, plans, how="left")
        .groupBy("month", "plan", "reason")
        .agg(
            *alias_columns(
                churn_events=count("*"),
                customers=count_distinct("customer_id"),
                lost_list_mrr=money_sum("price_monthly"),
            )
        )
    )


def plan_transition_matrix(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Count plan-to-plan transitions and churn (null ``to_plan``) after deduplicating events."""
    transition_counts = (
        events.where(col("event_type").isin("churn", *PLAN_CHANGE_TYPES))
        .select(
            "customer_id", "event_type", "old_plan_id", "new_plan_id", "occurred_at"
        )
        .distinct()
        .groupBy(
            (col("event_type") != "churn").alias("stays"), "old_plan_id", "new_plan_id"
        )
        .count()
    )
    is_retained = col("stays")
    price_change = to_money(when(is_retained, col("new_price_monthly"))) - col(
        "old_price_monthly"
    )
    matrix = (
        with_old_and_new_plan(transition_counts, plans)
        .where(
            col("old_plan").isNotNull() & (~is_retained | col("new_plan").isNotNull())
        )
        .groupBy(
            *alias_columns(
                from_plan="old_plan", to_plan=when(is_retained, col("new_plan"))
            )
        )
        .agg(
            *alias_columns(
                moves=F.sum("count"),
                list_mrr_change=money_sum(price_change * col("count")),
            )
        )
    )
    total_transitions = F.sum("moves").over(Window.partitionBy("from_plan"))
    share = percent("moves", total_transitions, places=2).alias("share_pct")
    return matrix.select("from_plan", "to_plan", "moves", share, "list_mrr_change")


def survival_curve(
    subscriptions: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier curve for each plan and billing cycle, in whole days of tenure.

    Subscriptions still active at ``as_of`` are right-censored at their tenure on that date.
    """
    cutoff = instant(as_of)
    cancelled_at = col("cancelled_at")
    observed_until = least(cancelled_at, cutoff)
    tenure = whole_days_between("started_at", observed_until).cast("int")
    tenure_counts = (
        with_plan(subscriptions.where(col("started_at") <= observed_until), plans)
        .groupBy("plan", "billing_cycle", tenure.alias("tenure_days"))
        .agg(*alias_columns(seen=count("*"), ended=count_if(cancelled_at <= cutoff)))
    )
    plan_window = Window.partitionBy("plan", "billing_cycle")
    at_risk = F.sum("seen").over(plan_window.orderBy(desc("tenure_days")))
    survival = product(1 - col("ended") / col("at_risk")).over(
        plan_window.orderBy("tenure_days")
    )
    return (
        tenure_counts.select(
            "plan", "billing_cycle", "tenure_days", at_risk.alias("at_risk"), "ended"
        )
        .where(col("ended") > 0)
        .withColumn("survival", survival)
    )


def trial_conversion(
    subscriptions: DataFrame,
    plans: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Count completed trials, conversions and paying conversions per month and plan."""
    paid_invoice_ids = (
        filter_succeeded_payments(payments)
        .select(col("invoice_id").alias("id"))
        .distinct()
    )
    paid_subscription_ids = (
        invoices.join(paid_invoice_ids, "id")
        .select(col("subscription_id").alias("id"))
        .distinct()
    )
    trials = with_plan(
        subscriptions.where(col("trial_ends_at") <= instant(as_of)), plans
    )
    is_active_after_trial = col("cancelled_at").isNull() | (
        col("cancelled_at") > col("trial_ends_at")
    )
    is_converted = (col("status") != "trialing") & is_active_after_trial
    return (
        flag_matches(trials, paid_subscription_ids, "has_paid")
        .groupBy(month_of("trial_ends_at").alias("month"), "plan")
        .agg(
            *alias_columns(
                trials=count("*"),
                converted=count_if(is_converted),
                paying=count_if(is_converted & col("has_paid")),
            )
        )
        .withColumn("conversion_pct", percent("converted", "trials", places=1))
    )
