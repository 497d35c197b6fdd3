"""Streaming jobs over the raw inbound feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from subtally.functions.columns import alias_columns
from subtally.functions.dates import DEFAULT_AS_OF
from subtally.functions.money import annual_to_monthly
from subtally.ingest.payments import deduplicate_by_payment_id, stage_payment_inserts
from subtally.ingest.records import (
    filter_accepted,
    filter_inserts,
    quarantine_table,
    filter_rejected,
)
from subtally.ingest.subscriptions import (
    SUBSCRIPTION_CHANGES,
    apply_changes,
    merge_changes,
    stage_subscription_records,
)
from subtally.metrics.pricing import with_annual_value
from subtally.operators.joins import union_by_name
from subtally.schema import (
    BIGINT,
    INBOUND_RECORDS,
    MONEY_TOTAL,
    PAYMENTS,
    SUBSCRIPTIONS,
    TEXT,
    define_table,
)
from subtally.session import stage
from subtally.sources.books import Books, TableChange, Overwrite, Upsert
from subtally.streaming.runner import Pace, read_stream, run_stream

# Store the raw record with its payment, so it can be quarantined if an earlier record arrives late.
INGESTED_PAYMENTS = define_table(
    "ingested_payments",
    ["id"],
    **PAYMENTS.column_types,
    sent_id=TEXT,
    record_id=BIGINT,
    payload=TEXT,
)
PAYMENT_QUARANTINE = quarantine_table("payment_quarantine")

SUBSCRIPTION_COUNTS = define_table(
    "book_counts",
    ["plan_id", "status", "billing_cycle"],
    plan_id=TEXT,
    status=TEXT,
    billing_cycle=TEXT,
    subscriptions=BIGINT,
)
LIVE_MRR = define_table(
    "live_mrr",
    ["plan", "status"],
    plan=TEXT,
    status=TEXT,
    subscriptions=BIGINT,
    monthly_value=MONEY_TOTAL,
)


def stream_ingest_payments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = Pace(),
) -> DataFrame:
    """Validate and deduplicate raw payment records, quarantining invalid and duplicate ones.

    For each payment ID the record with the lowest ``record_id`` is kept, even if it arrives last.
    """

    def build_changes(batch_df: DataFrame, books: Books) -> list[TableChange]:
        latest_source = Books.open(spark, source)
        staged_df = stage(
            stage_payment_inserts(
                batch_df,
                latest_source.payments,
                latest_source.invoices,
                latest_source.customers,
                as_of,
            )
        )
        valid_df = filter_accepted(staged_df).select(INGESTED_PAYMENTS.columns)
        existing_df = books.read_touched(INGESTED_PAYMENTS, valid_df)
        candidates_df = union_by_name(
            [existing_df.join(valid_df, "record_id", "left_anti"), valid_df]
        )
        deduplicated_df = stage(deduplicate_by_payment_id(candidates_df))
        duplicates_df = candidates_df.join(
            deduplicated_df, "record_id", "left_anti"
        ).select(
            "record_id",
            "payload",
            *alias_columns(
                table_name=lit(PAYMENTS.name), op=lit("insert"), reason=lit("duplicate")
            ),
        )
        return [
            Upsert(INGESTED_PAYMENTS, deduplicated_df),
            Upsert(
                PAYMENT_QUARANTINE,
                union_by_name([filter_rejected(staged_df), duplicates_df]),
            ),
        ]

    inserts_df = filter_inserts(
        read_stream(Books.open(spark, source), INBOUND_RECORDS, pace), PAYMENTS
    )
    books = Books.open_target(spark, target)
    ingested_df = run_stream(inserts_df, books, INGESTED_PAYMENTS, build_changes, pace)
    return ingested_df.select("record_id", "sent_id", *PAYMENTS.columns).drop("id")


def stream_live_mrr(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain subscription counts and monthly value per plan and status as changes arrive.

    The full subscriptions table is counted once. After that, each batch updates the counts
    incrementally, subtracting affected subscriptions from their old group and adding them to the new.
    """

    def build_changes(batch_df: DataFrame, books: Books) -> list[TableChange]:
        latest_source = Books.open(spark, source)
        valid_df = filter_accepted(
            stage_subscription_records(
                batch_df, latest_source.customers, latest_source.plans, as_of
            )
        )
        new_changes_df = stage(merge_changes(valid_df))
        prior_changes_df = books.read_touched(SUBSCRIPTION_CHANGES, new_changes_df)
        merged_df = merge_changes(union_by_name([prior_changes_df, new_changes_df]))
        affected_df = books.read_touched(SUBSCRIPTIONS, new_changes_df)
        count_dfs = [
            books.read(SUBSCRIPTION_COUNTS),
            apply_changes(affected_df, prior_changes_df).withColumn(
                "subscriptions", lit(-1)
            ),
            apply_changes(affected_df, merged_df).withColumn("subscriptions", lit(1)),
        ]
        return [
            Upsert(SUBSCRIPTION_CHANGES, merged_df),
            *_build_count_changes(union_by_name(count_dfs), latest_source.plans),
        ]

    source_books = Books.open(spark, source)
    books = source_books.clone_into(target, [SUBSCRIPTIONS])
    if not books.has(SUBSCRIPTION_COUNTS):
        initial_counts_df = books.subscriptions.withColumn("subscriptions", lit(1))
        books = books.commit(
            *_build_count_changes(initial_counts_df, source_books.plans)
        )
    inbound_df = read_stream(source_books, INBOUND_RECORDS, pace)
    records_df = inbound_df.where(col("table_name") == SUBSCRIPTIONS.name)
    return run_stream(records_df, books, LIVE_MRR, build_changes, pace)


def _build_count_changes(
    partial_counts_df: DataFrame, plans: DataFrame
) -> list[TableChange]:
    """Sum ``subscriptions`` per group and return overwrites for the count and live MRR tables."""
    count_col = col("subscriptions")
    counts_df = stage(
        partial_counts_df.groupBy(*SUBSCRIPTION_COUNTS.key)
        .agg(F.sum(count_col).alias("subscriptions"))
        .where(count_col > 0)
    )
    monthly_value = annual_to_monthly(F.sum(col("annual_value") * count_col))
    mrr_df = (
        with_annual_value(counts_df, plans)
        .groupBy(*LIVE_MRR.key)
        .agg(
            *alias_columns(subscriptions=F.sum(count_col), monthly_value=monthly_value)
        )
    )
    return [Overwrite(SUBSCRIPTION_COUNTS, counts_df), Overwrite(LIVE_MRR, mrr_df)]
