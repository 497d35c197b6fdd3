"""Predict which failed payments will be recovered by a retry."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, log1p, struct, when

from subtally.functions.columns import alias_columns
from subtally.functions.dates import instant, month_start_at, plus_days
from subtally.learning.models import fit_logistic_regression
from subtally.learning.snapshots import BACKTEST_MONTHS, smoothed_failure_rate
from subtally.metrics.revenue import has_failed, has_succeeded
from subtally.operators.ordered import OrderedGroups, RunningSum
from subtally.schema import PAYMENT_METHODS
from subtally.session import checkpoint

RECOVERY_DAYS = 30

# Each threshold gets an indicator feature, since payment limits make the effect a step function.
_AMOUNT_THRESHOLDS = (250, 500, 1_000, 2_500)


def predict_retry_success(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Predict the probability of collection within 30 days for each invoice whose first attempt
    failed in the last six months. ``recovered`` is the label, or null until it has matured.

    The model is trained only on full months whose labels were known when those six months began.
    """
    scoring_start = month_start_at(as_of, -BACKTEST_MONTHS)
    failed_at = col("failed_at")
    amount = col("amount")
    features = {
        "failure_rate": smoothed_failure_rate("failures", "attempts"),
        "is_first_attempt": col("attempts") == 0,
        "log_attempts": log1p(least("attempts", lit(30))),
        **{
            f"above_{threshold}": amount > threshold for threshold in _AMOUNT_THRESHOLDS
        },
        **{
            f"by_{method}": col("payment_method").eqNullSafe(method)
            for method in PAYMENT_METHODS
        },
    }
    examples = checkpoint(
        _build_retry_examples(payments).select(
            "invoice_id", failed_at, "recovered", *alias_columns(**features)
        )
    )
    training = examples.where(failed_at < instant(_label_cutoff(scoring_start)))
    return examples.where(failed_at >= instant(scoring_start)).select(
        "invoice_id",
        failed_at,
        *alias_columns(
            probability=fit_logistic_regression(training, [*features], "recovered"),
            recovered=when(failed_at < instant(_label_cutoff(as_of)), col("recovered")),
        ),
    )


def _label_cutoff(as_of: datetime) -> datetime:
    """Return the end of the last month for which every failure's recovery window has elapsed."""
    return month_start_at(as_of - timedelta(days=RECOVERY_DAYS))


def _build_retry_examples(payments: DataFrame) -> DataFrame:
    """Return failed first attempts with their label and the customer's prior attempt counts."""
    failure_flag = has_failed().cast("int")
    payment_history = OrderedGroups.of(
        payments, ["customer_id"], ["processed_at", "id"]
    ).scan(attempts_so_far=RunningSum(1), failures_so_far=RunningSum(failure_flag))
    attempt = struct(
        col("processed_at").alias("failed_at"),
        "id",
        "status",
        "amount",
        "payment_method",
        *alias_columns(
            attempts=col("attempts_so_far") - 1,
            failures=col("failures_so_far") - failure_flag,
        ),
    )
    collected_at = F.min(when(has_succeeded(), col("processed_at")))
    is_recovered = col("collected_at") <= plus_days("failed_at", RECOVERY_DAYS)
    return (
        payment_history.rows.groupBy("invoice_id")
        .agg(*alias_columns(first=F.min(attempt), collected_at=collected_at))
        .select("invoice_id", "collected_at", "first.*")
        .where(has_failed())
        .withColumn("recovered", coalesce(is_recovered, lit(False)))
    )
