"""Upsert subscriptions from inserts and partial updates.

All records for a subscription reduce to one *change*: its first insert and, for each column, the
latest update that sets it. Changes are merged with ``min`` and ``max``, so the result is unaffected
by out-of-order or duplicate records, within a batch or across batches.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    nullif,
    struct,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.ingest.records import (
    QUARANTINE_COLUMNS,
    deduplicate_records,
    reject,
    reject_orphans,
    validate_records,
)
from subtally.ingest.rules import is_field_present
from subtally.operators.joins import skew_safe_join
from subtally.schema import SUBSCRIPTIONS, TEXT, define_table
from subtally.session import stage

_MUTABLE_COLUMN_TYPES = {
    field.name: field.type for field in SUBSCRIPTIONS.fields if field.name != "id"
}

SUBSCRIPTION_CHANGES = define_table(
    "subscription_changes",
    ["id"],
    id=TEXT,
    created=f"struct<record_id:bigint,{','.join(f'{c}:{dtype}' for c, dtype in _MUTABLE_COLUMN_TYPES.items())}>",
    **{
        f"set_{c}": f"struct<record_id:bigint,value:{dtype}>"
        for c, dtype in _MUTABLE_COLUMN_TYPES.items()
    },
)


def stage_subscription_records(
    feed: DataFrame, customers: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    """Validate the feed's subscription records and return one change per record, with ``reason``."""
    is_insert = col("op") == "insert"
    is_update = col("op") == "update"
    subscription_feed = feed.where(col("table_name") == SUBSCRIPTIONS.name)
    records = validate_records(
        deduplicate_records(subscription_feed), SUBSCRIPTIONS, as_of
    )
    records = reject(records, col("fields.id").isNull(), "missing_id")
    records = reject(records, ~is_insert & ~is_update, "unknown_op")
    records = records.select(
        *QUARANTINE_COLUMNS,
        *SUBSCRIPTIONS.columns,
        *(
            (is_update & is_field_present(column)).alias(f"sets_{column}")
            for column in _MUTABLE_COLUMN_TYPES
        ),
    )
    parents = {"customers": customers, "plans": plans}
    records = reject_orphans(stage(records), SUBSCRIPTIONS, parents)

    def build_assignment(column: str) -> Column:
        versioned_value = struct("record_id", col(column).alias("value"))
        return when(col(f"sets_{column}"), versioned_value).alias(f"set_{column}")

    created = when(is_insert, struct("record_id", *_MUTABLE_COLUMN_TYPES)).alias(
        "created"
    )
    return records.select(
        *QUARANTINE_COLUMNS,
        "id",
        created,
        *map(build_assignment, _MUTABLE_COLUMN_TYPES),
    )


def merge_changes(changes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge changes into one row per subscription, computing any extra aggregates as well."""
    assignments = (
        F.max(f"set_{column}").alias(f"set_{column}")
        for column in _MUTABLE_COLUMN_TYPES
    )
    return changes.groupBy("id").agg(
        F.min("created").alias("created"), *assignments, *extra_aggs
    )


def apply_changes(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to subscriptions and flag newly created rows as ``inserted``.

    An existing row takes precedence over an insert, and a change with neither is dropped. Extra
    columns in ``changes`` are passed through.
    """
    existing = subscriptions.select(
        "id", struct(*_MUTABLE_COLUMN_TYPES).alias("stored")
    )
    is_new = col("stored").isNull()

    def resolve_value(column: str) -> Column:
        assignment = col(f"set_{column}")
        return (
            when(assignment.isNotNull(), assignment["value"])
            .when(is_new, col("created")[column])
            .otherwise(col("stored")[column])
            .alias(column)
        )

    extra_columns = [
        column
        for column in changes.columns
        if column not in SUBSCRIPTION_CHANGES.columns
    ]
    return (
        existing.join(changes, "id", "full")
        .where(~is_new | col("created").isNotNull())
        .select(
            "id",
            *map(resolve_value, _MUTABLE_COLUMN_TYPES),
            is_new.alias("inserted"),
            *extra_columns,
        )
    )


def upsert_records(
    subscriptions: DataFrame, records: DataFrame, applied: DataFrame
) -> DataFrame:
    """Upsert valid records with ``apply_changes``, skipping changes ``applied`` by earlier runs.

    Skipping them prevents a redelivered record from overwriting later changes to its subscription.
    The result includes each row's ``updates`` count and the state to persist, as ``applied``.
    """
    changes = merge_changes(records, count_if(col("op") == "update").alias("updates"))
    previous_state = applied.select("id", struct(*applied.columns).alias("before"))
    is_first_change = col("before").isNull()
    assignment_columns = [f"set_{column}" for column in _MUTABLE_COLUMN_TYPES]
    latest = {name: greatest(name, f"before.{name}") for name in assignment_columns}
    pending_changes = changes.join(previous_state, "id", "left").select(
        "id",
        "updates",
        when(is_first_change, col("created")).alias("created"),
        *(
            nullif(latest[name], col("before")[name]).alias(name)
            for name in assignment_columns
        ),
        *alias_columns(
            offered="created",
            creator="before.created",
            latest=struct(*alias_columns(**latest)),
        ),
    )
    applied_insert = when(col("inserted"), col("offered")).otherwise(col("creator"))
    new_state = struct("id", applied_insert.alias("created"), "latest.*")
    return apply_changes(subscriptions, pending_changes).select(
        *SUBSCRIPTIONS.columns,
        "inserted",
        *alias_columns(
            updates=coalesce("updates", lit(0)),
            applied=when(col("latest").isNotNull(), new_state),
        ),
    )


def reject_unapplied_changes(records: DataFrame, applied: DataFrame) -> DataFrame:
    """Reject updates that matched no subscription and inserts that did not create one."""
    outcomes = applied.select(
        "id", *alias_columns(_creator="created.record_id", _exists=lit(True))
    )
    is_duplicate = (col("op") == "insert") & ~col("record_id").eqNullSafe(
        col("_creator")
    )
    records = reject(
        skew_safe_join(records, outcomes, "id", "left"), is_duplicate, "duplicate"
    )
    return reject(records, col("_exists").isNull(), "unmatched").drop(
        "_creator", "_exists"
    )
