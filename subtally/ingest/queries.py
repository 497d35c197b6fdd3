"""Queries that preview the inbound feed of a source directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.dates import DEFAULT_AS_OF
from subtally.ingest.records import get_inserts_with_defaults
from subtally.schema import INBOUND_RECORDS, get_stored_table
from subtally.sources.books import Books


def apply_defaults(
    spark: SparkSession,
    source: str,
    as_of: datetime = DEFAULT_AS_OF,
    table: str = "invoices",
) -> DataFrame:
    """Return a table's inbound inserts as they would be stored, with defaults applied."""
    feed = Books.open(spark, source).read(INBOUND_RECORDS)
    return get_inserts_with_defaults(feed, get_stored_table(table), as_of)
