"""Jobs that load the inbound feed into the stored tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from subtally.functions.dates import DEFAULT_AS_OF
from subtally.ingest.loading import validate_inserts
from subtally.ingest.records import (
    filter_accepted,
    deduplicate_records,
    filter_inserts,
    quarantine_table,
    filter_rejected,
)
from subtally.ingest.subscriptions import (
    SUBSCRIPTION_CHANGES,
    upsert_records,
    reject_unapplied_changes,
    stage_subscription_records,
)
from subtally.operators.joins import union_by_name
from subtally.operators.sieve import apply_bloom_filter, split_by_bloom_filter
from subtally.operators.writes import delete_by_key
from subtally.schema import (
    BIGINT,
    INBOUND_RECORDS,
    STORED_TABLES,
    SUBSCRIPTIONS,
    TEXT,
    define_table,
)
from subtally.session import stage, temporary_staging
from subtally.sources.books import Append, Books, TableChange, Overwrite, Upsert

LOAD_OUTCOMES = define_table(
    "load_outcomes", ["record_id"], record_id=BIGINT, table_name=TEXT, outcome=TEXT
)
LOAD_QUARANTINE = quarantine_table("load_quarantine")
MERGE_QUARANTINE = quarantine_table("merge_quarantine")
APPLIED_CHANGES = replace(SUBSCRIPTION_CHANGES, name="applied_subscription_changes")


def load_inbound_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the feed's inserts that pass validation and quarantine the rest.

    Returns the outcome of every record processed so far. Outcomes are committed together with the
    rows, and a record that already has an outcome is never reprocessed.
    """
    origin = Books.open(spark, source)
    books = origin.clone_into(target)
    with temporary_staging(spark):
        writes = _prepare_load(books, origin.read(INBOUND_RECORDS), as_of)
        return books.commit(*writes).read(LOAD_OUTCOMES)


def merge_subscription_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge the feed's subscription inserts and partial updates into a new snapshot.

    Returns every subscription with an ``inserted`` flag and an ``updates`` count. Invalid or
    unmatched records are quarantined, and are removed from quarantine once they are applied.
    """
    origin = Books.open(spark, source)
    books = origin.clone_into(target)
    feed_df = origin.read(INBOUND_RECORDS)
    records_df = stage(
        stage_subscription_records(feed_df, books.customers, books.plans, as_of)
    )
    valid_df = filter_accepted(records_df)
    candidates_df, unchanged_df = split_by_bloom_filter(
        books.subscriptions, valid_df, "id"
    )
    merged_df = stage(
        upsert_records(
            candidates_df, valid_df, books.read_touched(APPLIED_CHANGES, valid_df)
        )
    )
    snapshot_df = union_by_name([merged_df.drop("applied"), unchanged_df]).fillna(
        {"inserted": False, "updates": 0}
    )
    applied_df = merged_df.where(col("applied").isNotNull()).select("applied.*")
    processed_ids_df = records_df.select("record_id").distinct()
    still_quarantined_df = delete_by_key(
        books.read_or_empty(MERGE_QUARANTINE), processed_ids_df
    )
    rejected_df = filter_rejected(
        reject_unapplied_changes(records_df, applied_df)
    ).select(MERGE_QUARANTINE.columns)
    books.commit(
        Overwrite(SUBSCRIPTIONS, snapshot_df),
        Upsert(APPLIED_CHANGES, applied_df),
        Overwrite(MERGE_QUARANTINE, union_by_name([still_quarantined_df, rejected_df])),
    )
    return snapshot_df


def _prepare_load(
    books: Books, feed_df: DataFrame, as_of: datetime
) -> list[TableChange]:
    inserts_df = filter_inserts(feed_df)
    prior_outcomes_df = apply_bloom_filter(
        books.read_or_empty(LOAD_OUTCOMES), inserts_df, "record_id"
    )
    unprocessed_df = deduplicate_records(inserts_df).join(
        prior_outcomes_df, "record_id", "left_anti"
    )
    records_df = stage(unprocessed_df.sortWithinPartitions("table_name"))
    stored_dfs = {
        name: books.read_or_empty(table) for name, table in STORED_TABLES.items()
    }
    validated_dfs = validate_inserts(records_df, stored_dfs, as_of)

    table_name = col("table_name")
    unknown_table_df = records_df.where(
        table_name.isNull() | ~table_name.isin(*STORED_TABLES)
    )
    outcomes_df = union_by_name(
        df.select("record_id", "table_name", "reason")
        for df in (
            unknown_table_df.withColumn("reason", lit("unknown_table")),
            *validated_dfs.values(),
        )
    )
    return [
        *(
            Append(STORED_TABLES[name], filter_accepted(df))
            for name, df in validated_dfs.items()
        ),
        Append(
            LOAD_QUARANTINE,
            filter_rejected(outcomes_df).join(
                records_df.drop("table_name"), "record_id"
            ),
        ),
        Append(
            LOAD_OUTCOMES,
            outcomes_df.withColumn("outcome", coalesce("reason", lit("loaded"))),
        ),
    ]
