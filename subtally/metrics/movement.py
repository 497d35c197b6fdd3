"""Monthly MRR movement (new, expansion, contraction and churn) as shown on the dashboard.

The components come from different sources and do not reconcile to current MRR: new subscriptions
are priced at their current plan, so later plan changes are double-counted, and reactivations are
not counted. Use ``mrr_bridge`` for a breakdown that reconciles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from subtally.functions.columns import alias_columns
from subtally.functions.dates import month_of
from subtally.functions.money import money_sum, annual_to_monthly
from subtally.metrics.pricing import (
    list_price_change,
    with_annual_value,
    with_old_and_new_plan,
)
from subtally.operators.joins import union_by_name

PLAN_CHANGE_TYPES = ("upgrade", "downgrade")


def new_mrr(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute new MRR per month from subscriptions that start in their customer's first month."""
    return _convert_annual_to_monthly(
        _sum_components_by_month(
            _new_mrr_component(with_annual_value(subscriptions, plans))
        )
    )


def plan_change_mrr(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute expansion and contraction MRR per month at monthly list prices.

    Event types are not validated against prices, so a mislabelled change gives a negative amount.
    """
    return _convert_annual_to_monthly(
        _sum_components_by_month(_plan_change_components(events, plans))
    )


def churned_mrr(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute the MRR of the subscriptions cancelled in each month."""
    return _convert_annual_to_monthly(
        _sum_components_by_month(
            _churned_mrr_component(with_annual_value(subscriptions, plans))
        )
    )


def mrr_movement(
    subscriptions: DataFrame,
    plans: DataFrame,
    events: DataFrame,
    preaggregated: DataFrame | None = None,
) -> DataFrame:
    """Compute the four MRR components and net new MRR for each month with any movement.

    Pass the output of ``preaggregate_subscriptions`` to compute churn from it and save a scan.
    """
    priced_subscriptions = with_annual_value(subscriptions, plans)
    churned = _churned_mrr_component(
        priced_subscriptions
        if preaggregated is None
        else with_annual_value(preaggregated, plans)
    )
    totals = _sum_components_by_month(
        union_by_name(
            [
                _new_mrr_component(priced_subscriptions),
                _plan_change_components(events, plans),
                churned,
            ]
        )
    )
    return _convert_annual_to_monthly(totals.withColumn("net_new_mrr", net_movement()))


def net_movement() -> Column:
    """Return new plus expansion MRR, minus contraction and churned MRR."""
    gross_new_mrr = col("new_mrr") + col("expansion_mrr")
    return gross_new_mrr - col("contraction_mrr") - col("churned_mrr")


def _convert_annual_to_monthly(annual_totals: DataFrame) -> DataFrame:
    """Convert annual amounts to monthly. Apply this last so that the components stay exact."""
    monthly_amounts = [
        annual_to_monthly(column).alias(column)
        for column in annual_totals.columns
        if column != "month"
    ]
    return annual_totals.select("month", *monthly_amounts).orderBy("month")


def _sum_components_by_month(components: DataFrame) -> DataFrame:
    amount_columns = (column for column in components.columns if column != "month")
    return components.groupBy("month").agg(
        *(money_sum(column).alias(column) for column in amount_columns)
    )


def _new_mrr_component(priced_subscriptions: DataFrame) -> DataFrame:
    return (
        priced_subscriptions.groupBy(
            "customer_id", month_of("started_at").alias("month")
        )
        .agg(money_sum("annual_value").alias("value"))
        .groupBy("customer_id")
        .agg(*alias_columns(month=F.min("month"), new_mrr=min_by("value", "month")))
        .drop("customer_id")
    )


def _plan_change_components(events: DataFrame, plans: DataFrame) -> DataFrame:
    plan_changes = events.where(col("event_type").isin(*PLAN_CHANGE_TYPES))
    annual_delta = list_price_change() * 12
    is_upgrade = col("event_type") == "upgrade"
    return with_old_and_new_plan(plan_changes, plans).select(
        *alias_columns(
            month=month_of("occurred_at"),
            expansion_mrr=when(is_upgrade, annual_delta),
            contraction_mrr=when(~is_upgrade, -annual_delta),
        )
    )


def _churned_mrr_component(priced_subscriptions: DataFrame) -> DataFrame:
    cancelled = priced_subscriptions.where(col("cancelled_at").isNotNull())
    return cancelled.select(
        *alias_columns(month=month_of("cancelled_at"), churned_mrr="annual_value")
    )
