"""Queries that run the analyses and projections against a source directory.

Scoring models with backtests run as jobs; see ``subtally.plans.scoring``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.dates import DEFAULT_AS_OF
from subtally.learning import churn, projections, segments
from subtally.sources.books import Books


def churn_drivers(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate how billing cycle, trial, price and a failed first payment affect early churn odds."""
    books = Books.open(spark, source)
    return churn.churn_drivers(
        books.subscriptions, books.plans, books.invoices, books.payments, as_of
    )


def customer_segments(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster paying customers into five segments by recency, frequency and revenue."""
    return segments.customer_segments(Books.open(spark, source).payments, as_of)


def mrr_forecast(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each plan's MRR for the next six months from its linear trend."""
    books = Books.open(spark, source)
    return projections.mrr_forecast(
        books.subscriptions, books.plans, books.events, as_of
    )


def plan_mix_projection(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Project how many current subscriptions remain, per plan, in each of the next 36 months."""
    books = Books.open(spark, source)
    return projections.plan_mix_projection(
        books.subscriptions, books.plans, books.events, as_of
    )


def expected_lifetime_value(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate a new subscription's billings over two years, per plan and billing cycle."""
    books = Books.open(spark, source)
    return projections.expected_lifetime_value(books.subscriptions, books.plans, as_of)
