"""Current recurring revenue metrics, based on each subscription's status and current plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_first, lit, zeroifnull

from subtally.functions.columns import alias_columns
from subtally.functions.dates import month_of
from subtally.functions.money import (
    to_money,
    money_sum,
    annual_to_monthly,
    percent,
    ratio,
)
from subtally.metrics.pricing import subscription_weight, is_active, with_annual_value
from subtally.schema import MONEY_TOTAL

DAYS_PER_MONTH = 30


def mrr_summary(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return one row with MRR, ARR (both null if nothing is active) and the active count."""
    annual_total = F.sum("annual_value")
    return with_annual_value(subscriptions.where(is_active()), plans).agg(
        *alias_columns(
            mrr=annual_to_monthly(annual_total),
            arr=annual_total.cast(MONEY_TOTAL),
            active_subscriptions=zeroifnull(F.sum(subscription_weight(subscriptions))),
        )
    )


def with_overall_arpu(summary: DataFrame) -> DataFrame:
    """Add ``arpu``, the mean monthly value per subscription, to ``mrr_summary``-style rows."""
    return summary.withColumn("arpu", ratio("arr", col("active_subscriptions") * 12))


def arpu_by_plan(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return ARPU per plan and 'Overall', highest first. ``customers`` counts subscriptions.

    The overall row is a union rather than a rollup so that it exists even if nothing is active.
    """
    per_plan = (
        with_annual_value(subscriptions.where(is_active()), plans)
        .groupBy("plan")
        .agg(
            *alias_columns(
                arr=F.sum("annual_value"),
                active_subscriptions=F.sum(subscription_weight(subscriptions)),
            )
        )
    )
    overall = per_plan.agg(
        *alias_columns(
            plan=lit("Overall"),
            arr=F.sum("arr"),
            active_subscriptions=coalesce(F.sum("active_subscriptions"), lit(0)),
        )
    )
    return (
        with_overall_arpu(per_plan.unionByName(overall))
        .select("plan", col("active_subscriptions").alias("customers"), "arpu")
        .orderBy(desc_nulls_first("arpu"), "plan")
    )


def run_rate(summary: DataFrame) -> DataFrame:
    """Convert ``mrr_summary`` to monthly, annual and daily rates, all 0 if nothing is active."""
    mrr = to_money("mrr")
    return summary.select(
        *alias_columns(
            mrr=mrr, arr=to_money("arr"), daily_run_rate=ratio(mrr, DAYS_PER_MONTH)
        )
    )


def cohort_nrr(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the share of each start-month cohort's MRR that is still active.

    Starting and retained MRR are both priced at the current plan, so this is a value-weighted
    survival rate and never exceeds 100. Use ``period_nrr`` to include expansion.
    """
    starting_arr = F.sum("annual_value")
    retained_arr = money_sum("annual_value", where=is_active())
    return (
        with_annual_value(subscriptions, plans)
        .groupBy(month_of("started_at").alias("month"))
        .agg(
            *alias_columns(
                starting_mrr=annual_to_monthly(starting_arr),
                retained_mrr=annual_to_monthly(retained_arr),
                nrr_pct=percent(retained_arr, starting_arr, places=1),
            )
        )
        .orderBy("month")
    )
