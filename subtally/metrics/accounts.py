"""Customer-level metrics: account overview, continuous subscription periods and linked accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    every,
    inline,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.functions.dates import month_of, whole_days_between
from subtally.functions.money import to_money, money_sum, annual_to_monthly
from subtally.metrics.ltv import with_lifetime_revenue
from subtally.metrics.pricing import is_active, with_annual_value
from subtally.metrics.revenue import has_failed, has_succeeded
from subtally.operators.components import connected_components
from subtally.operators.joins import skew_safe_join
from subtally.operators.ordered import PrecedingMax, OrderedGroups, RunningSum
from subtally.session import stage


def customer_overview(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return one wide row per customer, aggregating each table by customer before joining."""
    counts_as_active = is_active() & col("annual_value").isNotNull()
    subscription_stats = (
        with_annual_value(subscriptions, plans, how="left")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                cohort_month=month_of(F.min("started_at")),
                subscriptions=count("*"),
                active_subscriptions=count_if(counts_as_active),
                mrr=annual_to_monthly(
                    money_sum("annual_value", where=counts_as_active)
                ),
            )
        )
    )
    unpaid_invoice_stats = (
        invoices.where(col("status") == "unpaid")
        .groupBy("customer_id")
        .agg(*alias_columns(unpaid_invoices=count("*"), unpaid_amount=F.sum("amount")))
    )
    payment_stats = payments.groupBy("customer_id").agg(
        *alias_columns(
            lifetime_revenue=money_sum("amount", where=has_succeeded()),
            failed_payments=count_if(has_failed()),
        )
    )
    latest_events = events.groupBy("customer_id").agg(
        F.max(struct("occurred_at", "id", "event_type")).alias("last_event")
    )
    overview = customers.select(col("id").alias("customer_id"), "country")
    for aggregated in (
        subscription_stats,
        unpaid_invoice_stats,
        payment_stats,
        latest_events,
    ):
        overview = overview.join(aggregated, "customer_id", "left")
    count_columns = [
        "subscriptions",
        "active_subscriptions",
        "unpaid_invoices",
        "failed_payments",
    ]
    return overview.fillna(0, count_columns).select(
        col("customer_id").alias("id"),
        "country",
        "cohort_month",
        "subscriptions",
        "active_subscriptions",
        to_money("mrr").alias("mrr"),
        "unpaid_invoices",
        to_money("unpaid_amount").alias("unpaid_amount"),
        to_money("lifetime_revenue").alias("lifetime_revenue"),
        "failed_payments",
        *alias_columns(
            last_event_type="last_event.event_type",
            last_event_at="last_event.occurred_at",
        ),
    )


def customer_spells(subscriptions: DataFrame) -> DataFrame:
    """Merge each customer's overlapping or adjacent subscriptions into numbered periods (spells).

    ``gap_days`` is the gap since the previous spell. Zero-length subscriptions are excluded.
    """
    started_at = col("started_at")
    cancelled_at = col("cancelled_at")
    # Wrap the end in a struct so that an open-ended interval sorts after every date.
    interval_end = struct(
        *alias_columns(is_open=cancelled_at.isNull(), at=cancelled_at)
    )
    intervals = subscriptions.where(
        cancelled_at.isNull() | (cancelled_at > started_at)
    ).select("customer_id", "id", "started_at", "cancelled_at")
    is_reactivation = col("reached.at") < started_at
    new_spell_flag = when(col("reached").isNull() | is_reactivation, 1).otherwise(0)
    numbered_intervals = (
        OrderedGroups.of(intervals, ["customer_id"], ["started_at", "id"])
        .scan(reached=PrecedingMax(interval_end))
        .scan(spell=RunningSum(new_spell_flag))
    )
    return numbered_intervals.rows.groupBy(
        "customer_id", col("spell").cast("int").alias("spell_no")
    ).agg(
        *alias_columns(
            spell_start=F.min(started_at),
            spell_end=when(every(cancelled_at.isNotNull()), F.max(cancelled_at)),
            subscriptions=count("*"),
            gap_days=F.max(
                when(is_reactivation, whole_days_between("reached.at", started_at))
            ),
        )
    )


def linked_accounts(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each account with the size, earliest creation time and revenue of its firm.

    Accounts match on email, or on name and country, ignoring case and leading or trailing spaces.
    Matches are transitive, and each firm is identified by its smallest account id.
    """
    accounts = (
        with_lifetime_revenue(customers.select("id", "created_at"), payments)
        .join(_resolve_firms(customers), "id", "left")
        .withColumn("group_id", coalesce("firm", "id"))
    )
    group_stats = accounts.groupBy("group_id").agg(
        *alias_columns(
            group_size=count("*"),
            first_created_at=F.min("created_at"),
            group_revenue=money_sum("lifetime_revenue"),
        )
    )
    return skew_safe_join(accounts.select("id", "group_id"), group_stats, "group_id")


def _resolve_firms(customers: DataFrame) -> DataFrame:
    """Return the ``firm`` id of each account that shares a match key with another account.

    Accounts with the same match key are collapsed into one node up front. Only accounts that match
    on both keys, and so bridge two nodes, contribute edges to the connected components search.
    """
    account_nodes = stage(
        _build_account_edges(customers)
        .groupBy("id")
        .agg(*alias_columns(node=F.min("first_id"), other_node=F.max("first_id")))
    )
    resolved = skew_safe_join(
        account_nodes, connected_components(account_nodes.drop("id")), "node", "left"
    )
    return resolved.select("id", coalesce("component", "node").alias("firm"))


def _build_account_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the smallest id with the same match key, avoiding all-pairs edges."""
    email = _normalise_match_key("email")
    name = _normalise_match_key("name")
    country = _normalise_match_key("country")
    match_keys = array(
        when(
            email.isNotNull(),
            struct(*alias_columns(text=email, country=lit(None).cast("string"))),
        ),
        when(country.isNotNull(), struct(*alias_columns(text=name, country=country))),
    )
    account_keys = customers.select("id", inline(match_keys)).where(
        col("text").isNotNull()
    )
    shared_keys = (
        account_keys.groupBy("text", "country")
        .agg(*alias_columns(first_id=F.min("id"), holders=count("*")))
        .where(col("holders") > 1)
    )
    return skew_safe_join(account_keys, shared_keys, ["text", "country"]).select(
        "id", "first_id"
    )


def _normalise_match_key(column: str) -> Column:
    return nullif(lower(trim(column)), lit(""))
