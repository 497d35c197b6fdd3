"""Read-only billing reports over the tables in a source directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from subtally.billing import dunning, plan_changes, settlement
from subtally.billing.pending import get_pending_plan_changes
from subtally.functions.dates import DEFAULT_AS_OF
from subtally.schema import PLAN_CHANGE_REQUESTS
from subtally.sources.books import Books


def settle_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Derive each invoice's status from its payment attempts."""
    books = Books.open(spark, source)
    return settlement.settle_invoices(books.invoices, books.payments)


def payments_from_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Derive a payment from each invoice that has a payment timestamp."""
    return settlement.payments_from_invoices(Books.open(spark, source).invoices)


def retry_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Report failed first attempts and retry recoveries by month and payment method."""
    return settlement.retry_recovery(Books.open(spark, source).payments)


def dunning_queue(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List customers with overdue invoices and the dunning step for each."""
    books = Books.open(spark, source)
    return dunning.dunning_queue(books.invoices, books.payments, as_of)


def collection_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report refunds and days to pay by month, currency and payment method."""
    books = Books.open(spark, source)
    return dunning.collection_performance(books.invoices, books.payments)


def classify_plan_changes(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each plan-change request by direction and eligibility."""
    return plan_changes.classify_plan_changes(
        *_read_plan_change_inputs(spark, source), as_of
    )


def prorate_plan_changes(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the proration invoices for the pending plan changes."""
    changes = _get_next_plan_changes(Books.open(spark, source), as_of)
    return plan_changes.prorate_plan_changes(changes, as_of)


def apply_plan_changes(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the subscriptions table with the pending plan changes applied."""
    books = Books.open(spark, source)
    return plan_changes.apply_plan_changes(
        books.subscriptions, _get_next_plan_changes(books, as_of)
    )


def replay_plan_changes(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Replay plan-change requests in order, evaluating each against the plan then in effect."""
    return plan_changes.replay_plan_changes(
        *_read_plan_change_inputs(spark, source), as_of
    )


def _read_plan_change_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    books = Books.open(spark, source)
    return books.subscriptions, books.plans, books.read(PLAN_CHANGE_REQUESTS)


def _get_next_plan_changes(books: Books, as_of: datetime) -> DataFrame:
    pending = get_pending_plan_changes(books, books.read(PLAN_CHANGE_REQUESTS), as_of)
    return plan_changes.get_latest_plan_changes(
        books.subscriptions, books.plans, pending, as_of
    )
