"""Validate a whole feed of inserts against database-style constraints in one batch."""

from collections.abc import Iterator, Mapping
from datetime import datetime
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, when

from subtally.functions.columns import alias_columns
from subtally.ingest.records import (
    filter_accepted,
    filter_inserts,
    reject,
    reject_orphans,
    validate_records,
)
from subtally.operators.joins import skew_safe_join, union_by_name
from subtally.operators.sieve import apply_bloom_filter
from subtally.schema import STORED_TABLES, Table
from subtally.session import run_concurrently, stage


def validate_inserts(
    records: DataFrame, existing_tables: Mapping[str, DataFrame], as_of: datetime
) -> dict[str, DataFrame]:
    """Return each table's distinct inserts as typed rows, with a ``reason`` on rejected rows.

    Parent tables are validated before their children, so a foreign key may reference a row that
    arrives later in the feed, but not one that is rejected. The results are staged.
    """
    spark = records.sparkSession
    parents = dict(existing_tables)
    results = {}

    def parse_inserts(table: Table) -> DataFrame:
        parsed = validate_records(filter_inserts(records, table), table, as_of)
        return stage(parsed.select("record_id", "table_name", "reason", *table.columns))

    inserts = dict(
        zip(
            STORED_TABLES,
            run_concurrently(spark, parse_inserts, [*STORED_TABLES.values()]),
        )
    )

    def check_constraints(name: str) -> DataFrame:
        table = STORED_TABLES[name]
        df = reject_orphans(inserts[name], table, parents)
        return stage(
            _reject_duplicates(df, inserts[name], table, existing_tables[name])
        )

    for table_group in _group_tables_by_dependency():
        results.update(
            zip(table_group, run_concurrently(spark, check_constraints, table_group))
        )
        for name in table_group:
            parents[name] = union_by_name(
                [existing_tables[name], filter_accepted(results[name])]
            )
    return results


def _group_tables_by_dependency() -> Iterator[tuple[str, ...]]:
    """Yield stored table names in topological order, in groups that depend only on earlier groups."""
    sorter = TopologicalSorter(
        {
            name: {field.parent for field in table.fields if field.parent}
            for name, table in STORED_TABLES.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)


def _reject_duplicates(
    df: DataFrame, inserts: DataFrame, table: Table, existing: DataFrame
) -> DataFrame:
    """Enforce unique constraints, keeping the existing row or else the first valid record."""
    accepted = filter_accepted(df)
    for column in (field.name for field in table.fields if field.unique):
        existing_values = apply_bloom_filter(existing.select(column), inserts, column)
        is_new_value = every(col("record_id").isNotNull())
        conflicts = (
            union_by_name([existing_values, accepted.select(column, "record_id")])
            .groupBy(column)
            .agg(
                *alias_columns(
                    _claims=count("*"), _winner=when(is_new_value, F.min("record_id"))
                )
            )
            .where(col("_claims") > 1)
        )
        is_duplicate = col("_claims").isNotNull() & ~col("record_id").eqNullSafe(
            col("_winner")
        )
        df = reject(
            skew_safe_join(df, conflicts, column, "left"), is_duplicate, "duplicate"
        )
        df = df.drop("_claims", "_winner")
    return df
