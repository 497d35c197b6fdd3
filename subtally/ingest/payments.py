"""Ingest new payments from the inbound feed, accepting each exactly once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from subtally.ingest.records import (
    deduplicate_records,
    filter_inserts,
    reject,
    reject_orphans,
    validate_records,
)
from subtally.operators.joins import flag_matches
from subtally.operators.sieve import apply_bloom_filter
from subtally.schema import PAYMENTS
from subtally.session import stage


def stage_payment_inserts(
    feed: DataFrame,
    payments: DataFrame,
    invoices: DataFrame,
    customers: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Parse the feed's payment inserts and validate them against the stored tables.

    ``sent_id`` is the id in the payload, and ``id`` is the id to store. Duplicate payment ids
    within the feed are not handled here; see ``deduplicate_by_payment_id``.
    """
    validated = validate_records(
        deduplicate_records(filter_inserts(feed, PAYMENTS)), PAYMENTS, as_of
    )
    staged = stage(validated.withColumn("sent_id", col("fields.id")).drop("fields"))
    records = reject_orphans(
        staged, PAYMENTS, {"invoices": invoices, "customers": customers}
    )
    records = flag_matches(
        records, apply_bloom_filter(payments.select("id"), staged, "id"), "_is_stored"
    )
    return reject(records, col("_is_stored"), "duplicate").drop("_is_stored")


def deduplicate_by_payment_id(records: DataFrame) -> DataFrame:
    """Keep the record with the smallest ``record_id`` for each payment id."""
    first_record = min_by(struct(*records.columns), "record_id").alias("first")
    return records.groupBy("id").agg(first_record).select("first.*")
