"""Parse, validate and cast inbound records.

Invalid records are tagged with a rejection ``reason`` and stay in the same DataFrame as the valid
ones. Only the first reason is kept.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    lit,
    map_keys,
    when,
)

from subtally.functions.columns import prevent_inlining
from subtally.functions.ids import derived_id
from subtally.functions.json_text import parse_json_object
from subtally.ingest.rules import (
    record_rejection_reason,
    parse_field_value,
    is_field_present,
)
from subtally.operators.joins import flag_matches
from subtally.operators.sieve import apply_bloom_filter
from subtally.operators.writes import default_value
from subtally.schema import BIGINT, TEXT, Table, define_table

QUARANTINE_COLUMNS = {
    "record_id": BIGINT,
    "table_name": TEXT,
    "op": TEXT,
    "payload": TEXT,
    "reason": TEXT,
}


def quarantine_table(name: str) -> Table:
    """Define a table that stores raw rejected records with their rejection reason."""
    return define_table(name, ["record_id"], **QUARANTINE_COLUMNS)


def filter_inserts(feed: DataFrame, table: Table | None = None) -> DataFrame:
    """Return the feed's inserts, optionally only those that match the table's name exactly."""
    inserts = feed.where(col("op") == "insert")
    return inserts if table is None else inserts.where(col("table_name") == table.name)


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Deduplicate on ``record_id``. Redelivered records are exact copies, so any one can be kept."""
    return feed.select("record_id", "table_name", "op", "payload").dropDuplicates(
        ["record_id"]
    )


def parse_payload(records: DataFrame) -> DataFrame:
    """Add ``fields``: the payload parsed as a map, or null if it is not a JSON object."""
    return records.withColumn("fields", prevent_inlining(parse_json_object("payload")))


def validate_records(records: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Add ``fields``, the ``typed_columns`` and a ``reason`` if row-level validation fails."""
    parsed = parse_payload(records).select("*", *typed_columns(table, as_of))
    return parsed.withColumn("reason", record_rejection_reason(table))


def typed_columns(table: Table, as_of: datetime) -> list[Column]:
    """Build the table's columns from ``fields``: the default if omitted, null if unparseable."""
    generated_id = derived_id("inbound record", "record_id")
    columns = []
    for field in table.fields:
        value = parse_field_value(field)
        if field.default is not None:
            default = default_value(field, as_of, generated_id)
            value = when(is_field_present(field.name), value).otherwise(default)
        columns.append(value.alias(field.name))
    return columns


def get_inserts_with_defaults(
    feed: DataFrame, table: Table, as_of: datetime
) -> DataFrame:
    """Return a table's unvalidated inserts as they would be stored, with a count of defaults used."""
    records = parse_payload(deduplicate_records(filter_inserts(feed, table))).where(
        col("fields").isNotNull()
    )
    fields_with_defaults = lit(
        [field.name for field in table.fields if field.default is not None]
    )
    defaults_used = array_size(array_except(fields_with_defaults, map_keys("fields")))
    return records.select(
        "record_id", *typed_columns(table, as_of), defaults_used.alias("defaults_used")
    )


def reject(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on records that match the condition and are not already rejected."""
    return records.withColumn("reason", coalesce("reason", when(condition, reason)))


def reject_orphans(
    records: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Reject staged, typed records with a foreign key not in ``parents`` (keyed by table name)."""
    checked = records
    for field in table.fields:
        if field.parent:
            parent_ids = parents[field.parent].select(col("id").alias(field.name))
            checked = flag_matches(
                checked,
                apply_bloom_filter(parent_ids, records, field.name),
                "_is_known",
            )
            is_orphan = col(field.name).isNotNull() & ~col("_is_known")
            checked = reject(checked, is_orphan, "orphan").drop("_is_known")
    return checked


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the records that have no rejection reason."""
    return records.where(col("reason").isNull())


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the records that have a rejection reason."""
    return records.where(col("reason").isNotNull())
