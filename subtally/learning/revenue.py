"""Predict revenue per customer for the next six months."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from subtally.billing.schedule import period_days, period_price
from subtally.functions.columns import alias_columns
from subtally.functions.dates import is_active_at, count_periods_started, plus_days
from subtally.functions.money import to_money, money_sum
from subtally.learning.models import fit_linear_regression
from subtally.learning.snapshots import (
    HORIZON_DAYS,
    Snapshots,
    smoothed_failure_rate,
    horizon_end,
)
from subtally.metrics.pricing import with_plan
from subtally.metrics.revenue import has_failed, has_succeeded

# A billing period that started within this many days is usually billed but not yet paid.
_IN_FLIGHT_DAYS = 3


def predict_customer_revenue(
    subscriptions: DataFrame, plans: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Predict each customer's revenue over 180 days, at ``as_of`` and at the backtest snapshot.

    The billing schedule determines the amount due. The model learns how much of it is collected,
    given the billing cycle and the customer's history of failed payments.
    """
    snapshots = Snapshots(as_of)
    total_due = col("due_monthly") + col("due_annually")
    features = [
        "due_monthly",
        "due_annually",
        "in_flight",
        "due_at_risk",
        "past_if_running",
    ]
    examples = (
        _aggregate_scheduled_billings(
            snapshots.spread(with_plan(subscriptions, plans, how="left"))
        )
        .join(
            _aggregate_snapshot_payments(snapshots.spread(payments)),
            ["customer_id", "snapshot"],
            "left",
        )
        .withColumns({"past": to_money("past"), "actual": to_money("actual")})
        .withColumn(
            "due_at_risk", total_due * smoothed_failure_rate("failures", "attempts")
        )
        .withColumn(
            "past_if_running", when(col("due_monthly") > 0, col("past")).otherwise(0)
        )
    )
    # Errors grow with account size. Without weights, a single reseller would dominate the fit.
    weight = 1 / F.pow(
        F.abs(total_due) + F.abs("in_flight") + F.abs("past_if_running") + 1_000, 2
    )
    scored = snapshots.score(
        examples,
        lambda training: fit_linear_regression(training, features, "actual", weight),
    )
    return scored.select(
        "scored_on",
        "customer_id",
        *alias_columns(
            past_revenue="past",
            predicted_revenue="prediction",
            actual_revenue=when(col("is_backtest"), col("actual")),
        ),
    )


def compute_backtest_mae(predictions: DataFrame) -> DataFrame:
    """Return one row with the backtest MAE of the model and of a naive past-revenue baseline."""

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col).cast("double") - col("actual_revenue")))

    return predictions.where(col("actual_revenue").isNotNull()).agg(
        *alias_columns(
            cases=count("*"),
            mean_absolute_error=mean_absolute_error("predicted_revenue"),
            naive_error=mean_absolute_error("past_revenue"),
        )
    )


def _aggregate_scheduled_billings(subscriptions: DataFrame) -> DataFrame:
    """Sum the scheduled billings of active subscriptions for each customer known at a snapshot."""
    snapshot = col("snapshot")
    is_monthly = col("billing_cycle") == "monthly"

    def sum_billings(start: Column, end: Column, condition: Column) -> Column:
        period_counts = [
            count_periods_started("started_at", bound, period_days())
            for bound in (start, end)
        ]
        return money_sum(
            period_price() * (period_counts[1] - period_counts[0]),
            is_active_at(snapshot) & condition,
        )

    return (
        subscriptions.where(col("started_at") < snapshot)
        .groupBy("customer_id", snapshot)
        .agg(
            *alias_columns(
                due_monthly=sum_billings(snapshot, horizon_end(), is_monthly),
                due_annually=sum_billings(snapshot, horizon_end(), ~is_monthly),
                in_flight=sum_billings(
                    plus_days(snapshot, -_IN_FLIGHT_DAYS), snapshot, lit(True)
                ),
            )
        )
    )


def _aggregate_snapshot_payments(payments: DataFrame) -> DataFrame:
    """Aggregate prior payment history and subsequent revenue (``actual``) by customer and snapshot."""
    processed_at = col("processed_at")
    snapshot = col("snapshot")
    is_before_snapshot = processed_at < snapshot
    is_recent = is_before_snapshot & (
        processed_at >= plus_days(snapshot, -HORIZON_DAYS)
    )
    return (
        payments.where(processed_at < horizon_end())
        .groupBy("customer_id", snapshot)
        .agg(
            *alias_columns(
                attempts=count_if(is_before_snapshot),
                failures=count_if(is_before_snapshot & has_failed()),
                past=money_sum("amount", where=is_recent & has_succeeded()),
                actual=money_sum("amount", where=~is_before_snapshot & has_succeeded()),
            )
        )
    )
