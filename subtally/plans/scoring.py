"""Jobs that train a model, write its scores, and write and log its backtest metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.dates import DEFAULT_AS_OF
from subtally.learning import churn, retries, revenue
from subtally.learning.models import evaluate_classifier
from subtally.schema import BIGINT, DATE, MONEY_TOTAL, TEXT, TIMESTAMP, define_table
from subtally.sources.books import Books, Overwrite

log = logging.getLogger(__name__)

_CLASSIFICATION_METRIC_COLUMNS = {
    "cases": BIGINT,
    "auc": "double",
    "mean_score": "double",
    "observed_share": "double",
}

CHURN_RISK = define_table(
    "churn_risk",
    ["scored_on", "subscription_id"],
    scored_on=DATE,
    subscription_id=TEXT,
    customer_id=TEXT,
    risk="double",
    churned="boolean",
)
CHURN_RISK_BACKTEST = define_table(
    "churn_risk_backtest", [], **_CLASSIFICATION_METRIC_COLUMNS
)

PREDICTED_REVENUE = define_table(
    "predicted_revenue",
    ["scored_on", "customer_id"],
    scored_on=DATE,
    customer_id=TEXT,
    past_revenue=MONEY_TOTAL,
    predicted_revenue="double",
    actual_revenue=MONEY_TOTAL,
)
PREDICTED_REVENUE_BACKTEST = define_table(
    "predicted_revenue_backtest",
    [],
    cases=BIGINT,
    mean_absolute_error="double",
    naive_error="double",
)

RETRY_PROBABILITIES = define_table(
    "retry_chances",
    ["invoice_id"],
    invoice_id=TEXT,
    failed_at=TIMESTAMP,
    probability="double",
    recovered="boolean",
)
RETRY_PROBABILITIES_BACKTEST = define_table(
    "retry_chances_backtest", [], **_CLASSIFICATION_METRIC_COLUMNS
)


def churn_risk_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Score each active subscription's risk of churning within 180 days."""
    books = Books.open(spark, source)
    scores_df = churn.churn_risk_scores(
        books.subscriptions, books.plans, books.payments, books.events, as_of
    )
    metrics_df = evaluate_classifier(scores_df, "risk", "churned")
    return _write_scores(
        spark,
        target,
        Overwrite(CHURN_RISK, scores_df),
        Overwrite(CHURN_RISK_BACKTEST, metrics_df),
    )


def predict_customer_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict each customer's revenue over the next 180 days."""
    books = Books.open(spark, source)
    scores_df = revenue.predict_customer_revenue(
        books.subscriptions, books.plans, books.payments, as_of
    )
    backtest = Overwrite(
        PREDICTED_REVENUE_BACKTEST, revenue.compute_backtest_mae(scores_df)
    )
    return _write_scores(
        spark, target, Overwrite(PREDICTED_REVENUE, scores_df), backtest
    )


def predict_retry_success(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict the probability that each recent failed payment is recovered within 30 days."""
    scores_df = retries.predict_retry_success(Books.open(spark, source).payments, as_of)
    backtest = Overwrite(
        RETRY_PROBABILITIES_BACKTEST,
        evaluate_classifier(scores_df, "probability", "recovered"),
    )
    return _write_scores(
        spark, target, Overwrite(RETRY_PROBABILITIES, scores_df), backtest
    )


def _write_scores(
    spark: SparkSession, target: str | None, scores: Overwrite, backtest: Overwrite
) -> DataFrame:
    books = Books.open_target(spark, target).commit(scores, backtest)
    log.info("%s: %s", backtest.table.name, books.read(backtest.table).first().asDict())
    return books.read(scores.table)
