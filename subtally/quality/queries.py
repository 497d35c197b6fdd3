"""Entry points that run the data quality checks on the tables in a source directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from subtally.functions.dates import DEFAULT_AS_OF
from subtally.quality import assertions, feed, reconciliation, stored
from subtally.schema import INBOUND_RECORDS, PARENT_TABLES
from subtally.sources.books import Books


def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """Read the six stored tables with their declared schemas and profile every column."""
    return stored.profile_tables(Books.open(spark, source).stored_tables())


def audit_stored_tables(spark: SparkSession, source: str) -> DataFrame:
    """Count the stored rows that violate each constraint."""
    return stored.audit_tables(Books.open(spark, source).stored_tables())


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count the inbound records that would leave each required column null."""
    return feed.check_not_null(Books.open(spark, source).read(INBOUND_RECORDS))


def check_enums(spark: SparkSession, source: str) -> DataFrame:
    """Return inbound values that are not among their column's allowed values."""
    return feed.check_enums(Books.open(spark, source).read(INBOUND_RECORDS))


def check_type_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Return inbound values that do not fit their column's type, range or length."""
    return feed.check_type_bounds(Books.open(spark, source).read(INBOUND_RECORDS))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return IDs, emails and plan names that would be duplicates after appending the inbound records."""
    books = Books.open(spark, source)
    return feed.check_unique(books.read(INBOUND_RECORDS), books.stored_tables())


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return inbound foreign keys whose parent row is neither stored nor in the feed."""
    books = Books.open(spark, source)
    return feed.check_foreign_keys(
        books.read(INBOUND_RECORDS), books.stored_tables(PARENT_TABLES)
    )


def reconcile_churn_events(spark: SparkSession, source: str) -> DataFrame:
    """Return customers whose cancellation and churn event counts differ."""
    books = Books.open(spark, source)
    return reconciliation.reconcile_churn_events(books.subscriptions, books.events)


def reactivated_without_active(spark: SparkSession, source: str) -> DataFrame:
    """Return reactivated customers who have no active subscription."""
    books = Books.open(spark, source)
    return reconciliation.reactivated_without_active(books.events, books.subscriptions)


def future_cancellations(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return subscriptions whose cancellation is dated after ``as_of``."""
    return reconciliation.future_cancellations(
        Books.open(spark, source).subscriptions, as_of
    )


def reconcile_mrr(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile MRR by subscription status with MRR by start and cancellation dates."""
    books = Books.open(spark, source)
    return reconciliation.reconcile_mrr(books.subscriptions, books.plans, as_of)


def reconcile_invoice_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return invoices that are inconsistent with their payments."""
    books = Books.open(spark, source)
    return reconciliation.reconcile_invoice_payments(books.invoices, books.payments)


def reconcile_prorations(spark: SparkSession, source: str) -> DataFrame:
    """Check logged plan changes against the proration rule and the invoices."""
    books = Books.open(spark, source)
    return reconciliation.reconcile_prorations(
        books.events, books.plans, books.invoices
    )


def duplicate_charges(spark: SparkSession, source: str) -> DataFrame:
    """Return payments that duplicate an earlier payment within ten minutes."""
    return reconciliation.duplicate_charges(Books.open(spark, source).payments)


def check_metric_invariants(spark: SparkSession, source: str) -> DataFrame:
    """Run the recurring revenue assertions."""
    books = Books.open(spark, source)
    return assertions.check_metric_invariants(books.subscriptions, books.plans)


def reconcile_payment_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Run the payment status assertions."""
    return assertions.reconcile_payment_statuses(Books.open(spark, source).payments)


def data_test_suite(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run all data quality assertions and return a pass/fail row for each."""
    books = Books.open(spark, source)
    return assertions.data_test_suite(
        books.plans,
        books.subscriptions,
        books.invoices,
        books.payments,
        books.events,
        as_of,
    )
