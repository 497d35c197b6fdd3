"""Churn risk scoring and churn driver analysis."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from subtally.billing.schedule import period_days
from subtally.functions.columns import alias_columns
from subtally.functions.dates import (
    is_active_at,
    instant,
    count_periods_started,
    plus_days,
    whole_days_between,
)
from subtally.learning.models import fit_logistic_regression, build_training_set
from subtally.learning.snapshots import (
    HORIZON_DAYS,
    Snapshots,
    smoothed_failure_rate,
    horizon_end,
)
from subtally.metrics.pricing import with_plan
from subtally.metrics.revenue import has_failed
from subtally.operators.joins import skew_safe_join, union_by_name


def churn_risk_scores(
    subscriptions: DataFrame,
    plans: DataFrame,
    payments: DataFrame,
    events: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Predict each active subscription's probability of being cancelled within 180 days.

    Subscriptions are scored at ``as_of`` and backtested six months earlier, with the actual outcome
    in ``churned``. Status is not used because it reflects the current state and would leak the
    label into the backtest.
    """
    snapshots = Snapshots(as_of)
    snapshot = col("snapshot")
    activity = union_by_name(
        [
            payments.select(
                "customer_id", *alias_columns(at="processed_at", failed=has_failed())
            ),
            events.select("customer_id", "event_type", col("occurred_at").alias("at")),
        ]
    )
    customer_history = (
        snapshots.spread(activity)
        .where(col("at") < snapshot)
        .groupBy("customer_id", snapshot)
        .agg(
            *alias_columns(
                attempts=count("failed"),
                failures=count_if("failed"),
                churns=count_if(col("event_type") == "churn"),
                downgrades=count_if(col("event_type") == "downgrade"),
            )
        )
    )
    active = snapshots.spread(with_plan(subscriptions, plans, how="left")).where(
        is_active_at(snapshot)
    )
    churned = coalesce(col("cancelled_at") <= horizon_end(), lit(False))
    features = _build_risk_features()
    examples = skew_safe_join(
        active, customer_history, ["customer_id", "snapshot"], "left"
    ).select("id", "customer_id", snapshot, *alias_columns(churned=churned, **features))
    scored = snapshots.score(
        examples,
        lambda training: fit_logistic_regression(training, [*features], "churned"),
    )
    return scored.select(
        "scored_on",
        *alias_columns(
            subscription_id="id",
            customer_id="customer_id",
            risk="prediction",
            churned=when(col("is_backtest"), col("churned")),
        ),
    )


def churn_drivers(
    subscriptions: DataFrame,
    plans: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Estimate odds ratios for cancelling in the first 180 days, for annual billing, a trial, a
    price 1,000 higher and a failed first payment. Returns no rows unless both classes are present.

    Fits a logistic regression with a unit L2 penalty on the summed loss. Identical examples are
    pre-aggregated into weighted rows, so the solver sees only a few rows per plan.
    """
    attempt = struct("processed_at", "id", has_failed().alias("failed"))
    first_attempts = (
        payments.groupBy(col("invoice_id").alias("invoice"))
        .agg(F.min(attempt).alias("attempt"))
        .join(
            invoices.select(*alias_columns(invoice="id", id="subscription_id")),
            "invoice",
        )
        .groupBy("id")
        .agg(F.min("attempt")["failed"].alias("first_failed"))
    )
    early_churn_cutoff = plus_days("started_at", HORIZON_DAYS)
    features = {
        "annual": col("billing_cycle") == "annual",
        "trial": col("trial_ends_at").isNotNull(),
        "price": col("price_monthly") / 1000,
        "first_failed": coalesce("first_failed", lit(False)),
    }
    churned_early = coalesce(col("cancelled_at") <= early_churn_cutoff, lit(False))
    grouped_examples = (
        with_plan(subscriptions.where(early_churn_cutoff <= instant(as_of)), plans)
        .join(first_attempts, "id", "left")
        .groupBy(*alias_columns(left_early=churned_early, **features))
        .count()
    )
    training = build_training_set(
        grouped_examples.repartition(1), [*features], "left_early", weight="count"
    )
    weight = col("weight").cast("long")
    totals = training.agg(
        *alias_columns(
            examples=F.sum(weight), churned=F.sum(weight * col("label").cast("long"))
        )
    )
    num_examples, num_churned = totals.first()
    coefficients = {}
    if num_examples and 0 < num_churned < num_examples:
        model = LogisticRegression(
            regParam=1 / num_examples,
            standardization=False,
            weightCol="weight",
            tol=1e-13,
            maxIter=500,
        ).fit(training)
        coefficients = {
            "intercept": model.intercept,
            **dict(zip(features, model.coefficients)),
        }
    odds_ratios = map_from_arrays(
        lit([*coefficients]).cast("array<string>"),
        lit([math.exp(value) for value in coefficients.values()]).cast("array<double>"),
    )
    return totals.select(
        explode(odds_ratios).alias("feature", "odds_ratio"), "examples", "churned"
    )


def _build_risk_features() -> dict[str, Column]:
    snapshot = col("snapshot")
    is_annual = col("billing_cycle") == "annual"
    periods_billed = count_periods_started("started_at", snapshot, period_days())
    is_renewal_due = (
        count_periods_started("started_at", horizon_end(), period_days())
        > periods_billed
    )
    return {
        "is_annual": is_annual,
        "annual_renewal_due": is_annual & is_renewal_due,
        "log_price": log1p(greatest("price_monthly", lit(0))),
        "is_free": zeroifnull("price_monthly") <= 0,
        "log_tenure": log1p(whole_days_between("started_at", snapshot)),
        "in_trial": coalesce(col("trial_ends_at") > snapshot, lit(False)),
        "failure_rate": smoothed_failure_rate("failures", "attempts"),
        "has_churned": zeroifnull("churns") > 0,
        "has_downgraded": zeroifnull("downgrades") > 0,
    }
