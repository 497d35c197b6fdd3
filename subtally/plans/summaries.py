"""Jobs that maintain small aggregate tables so that readers need not scan the payments table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from subtally.functions.columns import alias_columns
from subtally.functions.dates import DEFAULT_AS_OF
from subtally.ingest.payments import deduplicate_by_payment_id, stage_payment_inserts
from subtally.ingest.records import filter_accepted
from subtally.metrics.approximate import (
    daily_payer_sketches,
    estimate_payers_between,
    estimate_trailing_payers,
)
from subtally.metrics.revenue import monthly_revenue
from subtally.operators.joins import union_by_name
from subtally.operators.sieve import apply_bloom_filter
from subtally.schema import (
    BIGINT,
    DATE,
    INBOUND_RECORDS,
    MONEY_TOTAL,
    PAYMENTS,
    define_table,
)
from subtally.session import checkpoint, stage
from subtally.sources.books import Books, TableChange, Overwrite, Upsert
from subtally.sources.parquet import conform_to_schema

MONTHLY_REVENUE = define_table(
    "monthly_revenue",
    ["month"],
    month=DATE,
    total_payments=BIGINT,
    revenue=MONEY_TOTAL,
    added_payments=BIGINT,
    added_revenue=MONEY_TOTAL,
)
REFRESHED_PAYMENTS = define_table(
    "refreshed_payments",
    ["id"],
    record_id=BIGINT,
    **{
        name: PAYMENTS.column_types[name]
        for name in ("id", "amount", "status", "processed_at")
    },
)
DAILY_PAYERS = define_table(
    "daily_payers", ["day"], day=DATE, payments=BIGINT, payers="binary"
)


def refresh_monthly_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Add the feed's new payments to the monthly revenue table and return that table.

    Accepted payments are persisted with their record ID, so they still count after leaving the
    feed. Each is superseded by a duplicate with a lower record ID, or by the same payment once it
    reaches the payments table. Stored payments are re-aggregated on every run, since any of them
    may have been refunded; only months whose totals changed are written, regardless of age.
    """
    origin = Books.open(spark, source)
    books = Books.open_target(spark, target)
    base_revenue_df = checkpoint(
        monthly_revenue(origin.payments).select(
            "*", *alias_columns(added_payments=lit(0), added_revenue=lit(0))
        )
    )
    if not books.has(MONTHLY_REVENUE):
        books = books.commit(Overwrite(MONTHLY_REVENUE, base_revenue_df))

    inserts_df = stage_payment_inserts(
        origin.read(INBOUND_RECORDS),
        origin.payments,
        origin.invoices,
        origin.customers,
        as_of,
    )
    previously_accepted_df = books.read_or_empty(REFRESHED_PAYMENTS).where(
        col("record_id").isNotNull()
    )
    accepted_df = stage(
        deduplicate_by_payment_id(
            conform_to_schema(filter_accepted(inserts_df), REFRESHED_PAYMENTS).union(
                previously_accepted_df
            )
        )
    )
    new_payments_df = accepted_df.join(
        apply_bloom_filter(origin.payments.select("id"), accepted_df, "id"),
        "id",
        "left_anti",
    )
    added_revenue_df = monthly_revenue(new_payments_df).select(
        "*", *alias_columns(added_payments="total_payments", added_revenue="revenue")
    )
    sum_exprs = (F.sum(column).alias(column) for column in MONTHLY_REVENUE.columns[1:])
    totals_df = checkpoint(
        conform_to_schema(
            union_by_name([base_revenue_df, added_revenue_df])
            .groupBy("month")
            .agg(*sum_exprs),
            MONTHLY_REVENUE,
        )
    )
    books = books.commit(
        _build_restatement(books.read(MONTHLY_REVENUE), totals_df),
        Upsert(REFRESHED_PAYMENTS, accepted_df.subtract(previously_accepted_df)),
    )
    return books.read(MONTHLY_REVENUE).orderBy("month")


def approx_trailing_payers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write daily payer sketches and estimate distinct payers over the trailing 30 and 365 days."""
    sketches_df = daily_payer_sketches(Books.open(spark, source).payments)
    books = Books.open_target(spark, target).commit(
        Overwrite(DAILY_PAYERS, sketches_df)
    )
    return estimate_trailing_payers(books.read(DAILY_PAYERS))


def approx_payers_between(
    spark: SparkSession, target: str, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct payers in a date range from stored sketches, without scanning payments."""
    return estimate_payers_between(
        Books.open(spark, target).read(DAILY_PAYERS), first_day, last_day
    )


def _build_restatement(before: DataFrame, after: DataFrame) -> TableChange:
    """Return an upsert of the changed months, or a full overwrite if a month has no payments left."""
    if before.join(after, "month", "left_anti").isEmpty():
        return Upsert(MONTHLY_REVENUE, after.subtract(before))
    return Overwrite(MONTHLY_REVENUE, after)
