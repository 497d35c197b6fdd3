"""Streaming jobs over payment attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_trunc, to_date, window

from subtally.functions.columns import alias_columns
from subtally.functions.money import money_sum, percent, ratio
from subtally.metrics.revenue import (
    has_failed,
    monthly_revenue,
    filter_succeeded_payments,
    with_country,
)
from subtally.operators.sieve import apply_bloom_filter
from subtally.operators.writes import increment_totals
from subtally.schema import BIGINT, DATE, MONEY_TOTAL, PAYMENTS, TEXT, define_table
from subtally.session import stage
from subtally.sources.books import Books, TableChange, Overwrite, Upsert
from subtally.streaming.runner import Pace, read_stream, run_stream

COUNTRY_REVENUE = define_table(
    "country_revenue",
    ["month", "country"],
    month=DATE,
    country=TEXT,
    total_payments=BIGINT,
    total_revenue=MONEY_TOTAL,
    avg_payment=MONEY_TOTAL,
)

FAILURE_RATES = define_table(
    "payment_failure_rates",
    ["window_start", "payment_method"],
    window_start=DATE,
    payment_method=TEXT,
    attempts=BIGINT,
    failed=BIGINT,
    failed_amount=MONEY_TOTAL,
    failure_pct="decimal(18,2)",
)


def stream_revenue_by_country(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain monthly revenue per country. Late-arriving payments update their original month."""

    def build_changes(payments: DataFrame, books: Books) -> list[TableChange]:
        # Aggregate per customer before joining, which a stream-static join would not allow.
        customer_revenue_df = stage(monthly_revenue(payments, "customer_id"))
        customer_ids_df = customer_revenue_df.select(col("customer_id").alias("id"))
        customers_df = apply_bloom_filter(
            Books.open(spark, source).customers, customer_ids_df, "id"
        )
        increments_df = with_country(customer_revenue_df, customers_df)
        totals_df = increment_totals(
            books.read_or_empty(COUNTRY_REVENUE).drop("avg_payment"),
            increments_df.withColumnRenamed("revenue", "total_revenue"),
            COUNTRY_REVENUE.key,
        )
        avg_payment = ratio("total_revenue", "total_payments")
        return [
            Upsert(COUNTRY_REVENUE, totals_df.withColumn("avg_payment", avg_payment))
        ]

    payments = read_stream(Books.open(spark, source), PAYMENTS, pace)
    succeeded_df = filter_succeeded_payments(payments).select(
        "customer_id", "amount", "status", "processed_at"
    )
    return run_stream(
        succeeded_df,
        Books.open_target(spark, target),
        COUNTRY_REVENUE,
        build_changes,
        pace,
    )


def stream_payment_failure_rate(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the failure rate per payment method over a 7-day window that slides daily."""
    payments = read_stream(Books.open(spark, source), PAYMENTS, pace)
    return run_stream(
        daily_attempts(payments),
        Books.open_target(spark, target),
        FAILURE_RATES,
        lambda days, _: [Overwrite(FAILURE_RATES, weekly_failure_rate(days))],
        pace,
        output_mode="complete",
    )


def daily_attempts(payments: DataFrame) -> DataFrame:
    """Aggregate attempts and failures per day and payment method, from a stream or a batch."""
    return payments.groupBy(
        date_trunc("day", "processed_at").alias("day"), "payment_method"
    ).agg(
        *alias_columns(
            attempts=count("*"),
            failed=count_if(has_failed()),
            failed_amount=money_sum("amount", where=has_failed()),
        )
    )


def weekly_failure_rate(days: DataFrame) -> DataFrame:
    """Compute failure rates from ``daily_attempts`` over 7-day windows starting at each midnight.

    Windowing daily aggregates instead of raw payments avoids replicating each payment seven times.
    """
    return (
        days.groupBy(window("day", "7 days", "1 day"), "payment_method")
        .agg(
            *alias_columns(
                attempts=F.sum("attempts"),
                failed=F.sum("failed"),
                failed_amount=money_sum("failed_amount"),
            )
        )
        .withColumn("window_start", to_date("window.start"))
        .withColumn("failure_pct", percent("failed", "attempts", places=2))
        .select(FAILURE_RATES.columns)
    )
