"""Forecast MRR, plan mix and lifetime value from historical trends."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    product,
    sequence,
    sort_array,
    struct,
    transform_values,
    try_divide,
    unix_micros,
    when,
)

from subtally.billing.schedule import period_days, period_price
from subtally.functions.columns import alias_columns
from subtally.functions.dates import (
    first_month_on_or_after,
    instant,
    month_number_to_date,
    month_number_at,
)
from subtally.functions.money import annual_to_monthly
from subtally.metrics.point_in_time import month_start_levels, priced_segments
from subtally.metrics.pricing import with_plan
from subtally.operators.intervals import forward_fill_points
from subtally.operators.joins import union_by_name

HISTORY_MONTHS = 12


def mrr_forecast(
    subscriptions: DataFrame,
    plans: DataFrame,
    events: DataFrame,
    as_of: datetime,
    months_ahead: int = 6,
) -> DataFrame:
    """Forecast MRR per plan by a least-squares fit to the last twelve month starts, floored at 0.

    Time is centred on the midpoint of the history, so the mean and slope reduce to plain sums. A
    month without subscriptions contributes nothing to them, which is equivalent to an MRR of 0.
    """
    last_month = month_number_at(as_of)
    history = range(last_month - HISTORY_MONTHS + 1, last_month + 1)
    midpoint = sum(history) / HISTORY_MONTHS
    sum_of_squares = sum((month - midpoint) ** 2 for month in history)

    levels = month_start_levels(priced_segments(subscriptions, plans, events), "plan")
    mrr = annual_to_monthly("value")
    offset = (col("point") - midpoint).cast("decimal(8,1)")
    trends = (
        forward_fill_points(levels, ["plan"], last_month)
        .where((col("point") >= history.start) & (col("intervals") > 0))
        .groupBy("plan")
        .agg(
            *alias_columns(
                mean=F.sum(mrr).cast("double") / HISTORY_MONTHS,
                slope=F.sum(mrr * offset).cast("double") / sum_of_squares,
            )
        )
    )
    forecast = greatest(col("mean") + col("slope") * offset, lit(0.0))
    future_months = sequence(lit(last_month + 1), lit(last_month + months_ahead))
    return trends.withColumn("point", explode(future_months)).select(
        "plan",
        *alias_columns(
            month=month_number_to_date("point"),
            forecast_mrr=forecast,
            forecast_arr=forecast * 12,
        ),
    )


def plan_mix_projection(
    subscriptions: DataFrame,
    plans: DataFrame,
    events: DataFrame,
    as_of: datetime,
    months_ahead: int = 36,
) -> DataFrame:
    """Project current subscriptions per plan using the past year's monthly plan change and churn
    rates. This is a Markov chain with no new subscriptions and no reactivations.
    """
    self_transitions = plans.select(
        *alias_columns(origin="id", destination="id", moves=lit(0), holding=lit(0))
    )
    observed = _count_monthly_transitions(
        priced_segments(subscriptions, plans, events), month_number_at(as_of)
    )
    origin_total = F.sum("moves").over(Window.partitionBy("origin"))
    is_same_plan = col("origin") == col("destination")
    per_plan = (
        union_by_name([observed, self_transitions])
        .groupBy("origin", "destination")
        .agg(*alias_columns(moves=F.sum("moves"), holding=F.sum("holding")))
        .withColumn(
            "rate",
            coalesce(try_divide("moves", origin_total), is_same_plan.cast("double")),
        )
        .where(col("destination").isNotNull())
        .groupBy("destination")
        .agg(
            *alias_columns(
                today=F.sum("holding").cast("double"),
                inflows=sort_array(collect_list(struct("origin", "rate"))),
            )
        )
    )
    # The chain has one state per plan, so it fits in one row regardless of the subscription count.
    markov_chain = per_plan.agg(
        *(
            map_from_entries(collect_list(struct("destination", column))).alias(column)
            for column in ("today", "inflows")
        )
    )
    monthly_mixes = aggregate(
        array_repeat(lit(0), months_ahead),
        array("today"),
        lambda acc, _: array_append(
            acc, _apply_monthly_transition(element_at(acc, -1))
        ),
    )
    projected = markov_chain.select(
        posexplode(monthly_mixes).alias("months_ahead", "mix")
    ).select("months_ahead", explode("mix").alias("plan_id", "held"))
    return with_plan(projected, plans).select(
        "months_ahead",
        "plan",
        *alias_columns(
            expected_subscriptions="held",
            expected_list_mrr=col("held") * col("price_monthly"),
        ),
    )


def expected_lifetime_value(
    subscriptions: DataFrame, plans: DataFrame, as_of: datetime, horizon_days: int = 730
) -> DataFrame:
    """Estimate a new subscription's lifetime (in days started) and billings within the horizon.

    Both are Kaplan-Meier estimates, so active (right-censored) subscriptions do not bias them
    downwards. Periods are billed in advance, so a cancellation only removes periods that have not
    started. There is no data beyond ``observed_days``, and no further churn is assumed.
    """
    group_keys = ["plan", "billing_cycle"]
    horizon = lit(horizon_days)
    observed_until = least("cancelled_at", instant(as_of))
    has_ended = col("cancelled_at") <= instant(as_of)
    age_days = (unix_micros(observed_until) - unix_micros("started_at")) / 86_400e6
    tenure = (
        when(has_ended, ceil(age_days)).otherwise(floor(age_days)).alias("tenure_days")
    )
    tenure_window = Window.partitionBy(group_keys).orderBy("tenure_days")
    at_risk = F.sum("seen").over(
        tenure_window.rowsBetween(0, Window.unboundedFollowing)
    )
    survival = product(1 - col("hazard")).over(
        tenure_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    life_table = (
        with_plan(subscriptions.where(col("started_at") <= observed_until), plans)
        .groupBy(*group_keys, period_price().cast("double").alias("price"), tenure)
        .agg(*alias_columns(seen=count("*"), ended=count_if(has_ended)))
        .withColumn("hazard", col("ended") / at_risk)
        .withColumn("chance", col("hazard") * coalesce(survival, lit(1.0)))
    )

    def billed_within(days: Column) -> Column:
        return ceil(days / period_days()) * col("price")

    def expected_value(at_horizon: Column, at_churn: Column) -> Column:
        return F.max(at_horizon) - F.sum(col("chance") * (at_horizon - at_churn))

    lifetime = least("tenure_days", horizon)
    return life_table.groupBy(group_keys).agg(
        *alias_columns(
            expected_days=expected_value(horizon, lifetime),
            expected_billings=expected_value(
                billed_within(horizon), billed_within(lifetime)
            ),
            observed_days=F.max(lifetime),
        )
    )


def _apply_monthly_transition(plan_mix: Column) -> Column:
    def sum_inflows(_: Column, inflows: Column) -> Column:
        return aggregate(
            inflows,
            lit(0.0),
            lambda acc, flow: acc + plan_mix[flow["origin"]] * flow["rate"],
        )

    return transform_values("inflows", sum_inflows)


def _count_monthly_transitions(segments: DataFrame, last_month: int) -> DataFrame:
    """Count transitions between consecutive month starts in the history (``moves``) and the
    subscriptions on each plan at its end (``holding``). A null ``destination`` means churn.
    """
    interval = struct(
        *alias_columns(
            opens=greatest(
                first_month_on_or_after("valid_from"), lit(last_month - HISTORY_MONTHS)
            ),
            closes=least(first_month_on_or_after("valid_to"), lit(last_month + 1)),
            origin="plan_id",
        )
    )
    # Each interval covers a month start in the history, so at most 13 are collected per subscription.
    plan_histories = (
        segments.where(interval["opens"] < interval["closes"])
        .groupBy("subscription_id")
        .agg(sort_array(collect_list(interval)).alias("path"))
        .select("path", posexplode("path").alias("turn", "stay"))
    )
    is_current = (col("stay.closes") > last_month).cast("int")
    self_transition = alias_columns(
        destination="stay.origin",
        moves=col("stay.closes") - col("stay.opens") - 1,
        holding=is_current,
    )
    exit_transition = alias_columns(
        destination=get("path", col("turn") + 1)["origin"],
        moves=1 - is_current,
        holding=lit(0),
    )
    return plan_histories.select(
        "stay.origin", inline(array(struct(*self_transition), struct(*exit_transition)))
    )
