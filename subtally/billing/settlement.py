"""Invoice settlement and payment retry recovery."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from subtally.functions.columns import alias_columns
from subtally.functions.dates import instant, month_of
from subtally.functions.ids import derived_id
from subtally.functions.money import money_sum, percent, ratio
from subtally.metrics.revenue import has_succeeded, filter_succeeded_payments
from subtally.operators.joins import skew_safe_join
from subtally.operators.ordered import FirstValue, OrderedGroups, RunningSum
from subtally.operators.sieve import apply_bloom_filter


def settle_invoices(invoices: DataFrame, attempts: DataFrame) -> DataFrame:
    """Mark each invoice paid at its first successful attempt, or else unpaid and a churn risk.

    The stored ``status`` and ``paid_at`` are overridden, except on void invoices.
    """
    attempt_stats = attempts.groupBy(col("invoice_id").alias("id")).agg(
        *alias_columns(
            attempts=count("*"),
            collected_at=F.min(when(has_succeeded(), col("processed_at"))),
        )
    )
    is_void = col("status") == "void"
    is_uncollected = col("collected_at").isNull()
    return invoices.join(attempt_stats, "id", "left").select(
        "id",
        "subscription_id",
        "customer_id",
        "amount",
        *alias_columns(
            status=when(is_void, "void")
            .when(is_uncollected, "unpaid")
            .otherwise("paid"),
            paid_at=when(is_void, col("paid_at")).otherwise(col("collected_at")),
            attempts=coalesce("attempts", lit(0)),
            involuntary_churn=~is_void & is_uncollected,
        ),
    )


def get_newly_paid_invoices(
    invoices: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the unpaid invoices fully covered by payments up to ``as_of``, marked as paid.

    An invoice is paid when its cumulative payments first reach its amount, or at creation if the
    amount is zero or negative. Unlike in ``settle_invoices``, a partial payment is not enough, so
    the remaining balance stays eligible for dunning.
    """
    unpaid = invoices.where(col("status") == "unpaid")
    payments_to_date = filter_succeeded_payments(payments).where(
        col("processed_at") <= instant(as_of)
    )
    amounts_due = unpaid.select(*alias_columns(invoice_id="id", due="amount"))
    candidate_payments = apply_bloom_filter(
        payments_to_date.select("invoice_id", "id", "amount", "processed_at"),
        amounts_due,
        "invoice_id",
    )
    running_totals = OrderedGroups.of(
        candidate_payments, ["invoice_id"], ["processed_at", "id"]
    ).scan(reached=RunningSum("amount"))
    covered_at = F.min(when(col("reached") >= col("due"), col("processed_at")))
    payment_totals = (
        skew_safe_join(running_totals.rows, amounts_due, "invoice_id")
        .groupBy(col("invoice_id").alias("id"))
        .agg(*alias_columns(collected=F.sum("amount"), covered_at=covered_at))
    )
    paid_at = when(col("amount") <= 0, col("created_at")).otherwise(col("covered_at"))
    return (
        unpaid.join(payment_totals, "id", "left")
        .where(
            (coalesce("collected", lit(0)) >= col("amount"))
            & (paid_at <= instant(as_of))
        )
        .withColumns({"status": lit("paid"), "paid_at": paid_at})
        .select(invoices.columns)
    )


def settle_periods(
    periods: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add ``status`` and ``paid_at`` to a billing schedule based on succeeded payments.

    A period is paid at the first succeeded payment on any invoice with the same subscription and
    period start.
    """
    first_payments = (
        filter_succeeded_payments(payments)
        .groupBy(col("invoice_id").alias("id"))
        .agg(F.min("processed_at").alias("collected_at"))
    )
    period_keys = ["subscription_id", "period_start"]
    paid_at = F.min("collected_at").alias("paid_at")
    paid_periods = invoices.join(first_payments, "id").groupBy(period_keys).agg(paid_at)
    status = when(col("paid_at").isNull(), "unpaid").otherwise("paid")
    return periods.join(paid_periods, period_keys, "left").withColumn("status", status)


def payments_from_invoices(invoices: DataFrame, method: str = "card") -> DataFrame:
    """Build one succeeded payment for the full amount of each invoice with a non-null ``paid_at``."""
    return invoices.where(col("paid_at").isNotNull()).select(
        *alias_columns(
            id=derived_id("payment", "id"),
            invoice_id="id",
            customer_id="customer_id",
            amount="amount",
            payment_method=lit(method),
            status=lit("succeeded"),
            processed_at="paid_at",
        )
    )


def retry_recovery(payments: DataFrame) -> DataFrame:
    """Aggregate invoices by the month and payment method of their first attempt, reporting
    first-attempt failures, recoveries by retry, the amount recovered and the average retry count.
    """
    attempts = payments.select(
        "invoice_id", "processed_at", "id", "status", "payment_method", "amount"
    )
    is_first = col("attempt") == 1
    attempt_struct = struct(
        month_of("processed_at").alias("month"), "payment_method", "status"
    )
    numbered_attempts = OrderedGroups.of(
        attempts, ["invoice_id"], ["processed_at", "id"]
    ).scan(
        attempt=RunningSum(1),
        successes=RunningSum(has_succeeded().cast("int")),
        first=FirstValue(attempt_struct),
    )
    first_failed = col("first.status") == "failed"
    is_recovery = first_failed & has_succeeded() & (col("successes") == 1)
    recovered_count = count_if(is_recovery)
    return numbered_attempts.rows.groupBy("first.month", "first.payment_method").agg(
        *alias_columns(
            invoices=count_if(is_first),
            first_failed=count_if(is_first & first_failed),
            recovered=recovered_count,
            recovered_amount=money_sum("amount", where=is_recovery),
            recovery_pct=percent(
                recovered_count, count_if(is_first & first_failed), places=1
            ),
            avg_retries=ratio(
                F.sum(when(is_recovery, col("attempt") - 1)), recovered_count
            ),
        )
    )
