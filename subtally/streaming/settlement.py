"""Match the payment stream to the invoice stream.

A stream-stream join without a watermark would keep both sides in state indefinitely. Instead, each
payment is aggregated into its invoice's row and discarded. Only payments whose invoice has not
arrived yet are buffered, in a separate table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from subtally.billing.dunning import retry_deadline_at
from subtally.functions.columns import alias_columns
from subtally.functions.dates import DEFAULT_AS_OF, instant
from subtally.functions.money import money_sum
from subtally.metrics.revenue import has_failed, has_succeeded
from subtally.operators.joins import skew_safe_join, union_by_name
from subtally.schema import (
    BIGINT,
    INVOICES,
    MONEY,
    MONEY_TOTAL,
    PAYMENTS,
    TEXT,
    TIMESTAMP,
    define_table,
)
from subtally.session import stage
from subtally.sources.books import Books, TableChange, Overwrite, Upsert
from subtally.streaming.runner import Pace, read_stream, run_stream

SETTLEMENTS = define_table(
    "invoice_settlements",
    ["invoice_id"],
    invoice_id=TEXT,
    customer_id=TEXT,
    amount=MONEY,
    deadline=TIMESTAMP,
    collected=MONEY_TOTAL,
    failed_attempts=BIGINT,
    state=TEXT,
)

# Void, zero-amount and credit invoices, tracked so their payments are not buffered indefinitely.
NON_COLLECTIBLE_INVOICES = define_table(
    "invoices_without_claim", ["invoice_id"], invoice_id=TEXT
)

EARLY_PAYMENTS = define_table(
    "early_payments",
    [],
    invoice_id=TEXT,
    amount=MONEY,
    status=TEXT,
    processed_at=TIMESTAMP,
)


def stream_invoice_settlement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each invoice's state: 'settled' within the retry window, 'overdue' or 'open'."""
    source_books = Books.open(spark, source)
    invoices = read_stream(source_books, INVOICES, pace).select(
        "customer_id",
        "amount",
        "status",
        *alias_columns(invoice_id="id", deadline=retry_deadline_at())
    )
    payments = read_stream(source_books, PAYMENTS, pace).where(
        has_succeeded() | has_failed()
    )
    return run_stream(
        union_by_name([invoices, payments.select(EARLY_PAYMENTS.columns)]),
        _mark_overdue_invoices(Books.open_target(spark, target), as_of),
        SETTLEMENTS,
        lambda batch_df, books: _settle_batch(batch_df, books, as_of),
        pace,
    )


def _mark_overdue_invoices(books: Books, as_of: datetime) -> Books:
    """Update invoices whose deadline has passed since the last run, as no input row triggers this."""
    if not books.has(SETTLEMENTS):
        return books
    stale_df = books.read(SETTLEMENTS).where(col("state") != _settlement_state(as_of))
    if stale_df.isEmpty():
        return books
    return books.commit(
        Upsert(SETTLEMENTS, stale_df.withColumn("state", _settlement_state(as_of)))
    )


def _settle_batch(
    batch_df: DataFrame, books: Books, as_of: datetime
) -> list[TableChange]:
    staged_df = stage(_with_record_kind(batch_df), partition_by="kind")
    kind = col("kind")
    attempts = union_by_name(
        [books.read_or_empty(EARLY_PAYMENTS), staged_df.where(kind == "attempt")]
    ).select(EARLY_PAYMENTS.columns)
    invoices = union_by_name(
        [_lookup_prior_invoices(books, attempts), staged_df.where(kind != "attempt")]
    )
    matched_df = stage(
        _match_attempts_to_invoices(attempts, invoices), partition_by="kind"
    )
    settlements_df = _add_attempt_totals(
        invoices.where(kind == "claim"), matched_df.where(kind == "in_time")
    )
    return [
        Upsert(
            SETTLEMENTS, settlements_df.withColumn("state", _settlement_state(as_of))
        ),
        Upsert(NON_COLLECTIBLE_INVOICES, staged_df.where(kind == "no_claim")),
        Overwrite(EARLY_PAYMENTS, matched_df.where(kind == "early")),
    ]


def _with_record_kind(batch_df: DataFrame) -> DataFrame:
    """Classify each row as a payment 'attempt', a collectible invoice ('claim') or 'no_claim'.

    Only collectible invoices keep their deadline.
    """
    is_collectible = (col("amount") > 0) & (col("status") != "void")
    kind = (
        when(col("deadline").isNull(), "attempt")
        .when(is_collectible, "claim")
        .when(~is_collectible, "no_claim")
    )
    return batch_df.withColumns(
        {"deadline": when(is_collectible, col("deadline")), "kind": kind}
    )


def _lookup_prior_invoices(books: Books, attempts: DataFrame) -> DataFrame:
    """Return the invoices from earlier batches that the attempts reference, with their ``kind``."""
    prior_invoices_df = union_by_name(
        books.read_touched(table, attempts).withColumn("kind", lit(kind))
        for table, kind in [
            (SETTLEMENTS, "claim"),
            (NON_COLLECTIBLE_INVOICES, "no_claim"),
        ]
    )
    # Materialize the result: two joins use it, and each would otherwise scan all stored settlements.
    return stage(prior_invoices_df) if books.has(SETTLEMENTS) else prior_invoices_df


def _match_attempts_to_invoices(attempts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return attempts made by their invoice's deadline ('in_time') or with no invoice yet ('early')."""
    deadlines_df = invoices.select(
        "invoice_id", "deadline", lit(True).alias("has_invoice")
    )
    is_on_time = col("processed_at") <= col("deadline")
    kind = when(col("has_invoice").isNull(), "early").when(is_on_time, "in_time")
    return (
        skew_safe_join(attempts, deadlines_df, "invoice_id", "left")
        .select(*attempts.columns, kind.alias("kind"))
        .where(col("kind").isNotNull())
    )


def _add_attempt_totals(
    collectible_invoices_df: DataFrame, on_time_attempts_df: DataFrame
) -> DataFrame:
    """Add on-time attempts to each invoice's collected amount and failed attempt count."""
    increments_df = on_time_attempts_df.groupBy("invoice_id").agg(
        *alias_columns(
            newly_collected=money_sum("amount", where=has_succeeded()),
            newly_failed=count_if(has_failed()),
        )
    )
    return (
        collectible_invoices_df.join(increments_df, "invoice_id", "left")
        .fillna(0, ["collected", "newly_collected", "failed_attempts", "newly_failed"])
        .withColumn("collected", col("collected") + col("newly_collected"))
        .withColumn("failed_attempts", col("failed_attempts") + col("newly_failed"))
    )


def _settlement_state(as_of: datetime) -> Column:
    return (
        when(col("collected") >= col("amount"), "settled")
        .when(col("deadline") <= instant(as_of), "overdue")
        .otherwise("open")
    )
