"""Rebuild the billing tables in stages from the subscriptions and the request feeds.

Each stage reads what the earlier stages committed, and commits its own writes together with a
progress marker. Stage order matters: subscriptions added by reactivation are not billed, periods
are billed at the plan held before any plan change, and prorations get no payment.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from subtally.billing import lifecycle, schedule, settlement
from subtally.functions.columns import alias_columns
from subtally.functions.dates import DEFAULT_AS_OF, to_utc, month_of
from subtally.operators.joins import union_by_name
from subtally.plans.billing import (
    DECIDED_PLAN_CHANGES,
    prepare_cancellations,
    prepare_plan_changes,
    prepare_reactivations,
)
from subtally.schema import (
    CANCEL_REQUESTS,
    CUSTOMER_EVENTS,
    CUSTOMERS,
    INVOICES,
    MONEY_TOTAL,
    PAYMENTS,
    PLAN_CHANGE_REQUESTS,
    PLANS,
    REACTIVATION_REQUESTS,
    SUBSCRIPTIONS,
)
from subtally.sources.books import Append, Books, TableChange, Truncate

# For each output table, the columns that supply the summary's "kind" and "month" grouping keys.
_SUMMARY_COLUMNS = (
    (SUBSCRIPTIONS, "status", "started_at"),
    (INVOICES, "status", "period_start"),
    (PAYMENTS, "status", "processed_at"),
    (CUSTOMER_EVENTS, "event_type", "occurred_at"),
)


def lifecycle_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild subscriptions, invoices, payments and events, and summarise them by kind and month.

    A rerun with the same ``as_of`` resumes after the last committed stage; a different ``as_of``
    restarts from the first stage.
    """
    origin = Books.open(spark, source)
    books = origin.clone_into(target, [PLANS, CUSTOMERS])
    if books.root == origin.root:
        raise ValueError(
            "The rebuild replaces tables that it reads: give it a target of its own."
        )
    run_id = to_utc(as_of).isoformat()
    last_run_id, completed_stages = books.progress.get("lifecycle_load", (run_id, 0))
    for stage_number, stage in enumerate(STAGES, start=1):
        if last_run_id != run_id or stage_number > completed_stages:
            books = books.commit(
                *stage(origin, books, as_of), lifecycle_load=(run_id, stage_number)
            )
    return summarize_tables(books)


def summarize_tables(books: Books) -> DataFrame:
    """Return row counts and amounts for the rebuilt tables, by status or event type and month."""
    combined_df = union_by_name(
        books.read(table).withColumns(
            {
                "table_name": lit(table.name),
                "kind": col(kind_col),
                "month": month_of(time_col),
            }
        )
        for table, kind_col, time_col in _SUMMARY_COLUMNS
    )
    return combined_df.groupBy("table_name", "kind", "month").agg(
        *alias_columns(row_count=count("*"), amount=F.sum("amount").cast(MONEY_TOTAL))
    )


def _apply_cancellations(
    origin: Books, books: Books, as_of: datetime
) -> list[TableChange]:
    _, writes = prepare_cancellations(origin, origin.read(CANCEL_REQUESTS), as_of)
    tables_to_truncate = (INVOICES, PAYMENTS, CUSTOMER_EVENTS, DECIDED_PLAN_CHANGES)
    return [*writes, *map(Truncate, tables_to_truncate)]


def _generate_invoices(
    origin: Books, books: Books, as_of: datetime
) -> list[TableChange]:
    periods_df = schedule.billing_schedule(books.subscriptions, books.plans, as_of)
    settled_df = settlement.settle_periods(periods_df, origin.invoices, origin.payments)
    return [Append(INVOICES, schedule.period_invoices(settled_df, as_of))]


def _generate_payments(
    origin: Books, books: Books, as_of: datetime
) -> list[TableChange]:
    return [Append(PAYMENTS, settlement.payments_from_invoices(books.invoices))]


def _generate_events(origin: Books, books: Books, as_of: datetime) -> list[TableChange]:
    events_df = lifecycle.lifecycle_events(books.subscriptions, books.invoices)
    return [Append(CUSTOMER_EVENTS, events_df)]


def _apply_reactivations(
    origin: Books, books: Books, as_of: datetime
) -> list[TableChange]:
    _, writes = prepare_reactivations(books, origin.read(REACTIVATION_REQUESTS), as_of)
    return writes


def _apply_plan_changes(
    origin: Books, books: Books, as_of: datetime
) -> list[TableChange]:
    _, writes = prepare_plan_changes(books, origin.read(PLAN_CHANGE_REQUESTS), as_of)
    return writes


STAGES = (
    _apply_cancellations,
    _generate_invoices,
    _generate_payments,
    _generate_events,
    _apply_reactivations,
    _apply_plan_changes,
)
