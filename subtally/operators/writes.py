"""INSERT, UPDATE and DELETE semantics, implemented as DataFrame transformations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, uuid, when

from subtally.functions.dates import instant
from subtally.operators.joins import skew_safe_join, union_by_name
from subtally.operators.sieve import split_by_bloom_filter
from subtally.schema import Field, GeneratedDefault, Table


def default_value(field: Field, as_of: datetime, id_expr: Column) -> Column:
    """Return the default for a field omitted from an insert, or null if it has no default."""
    if field.default is GeneratedDefault.FRESH_ID:
        return id_expr
    if field.default is GeneratedDefault.AS_OF:
        return instant(as_of)
    return lit(field.default).cast(field.type)


def apply_defaults(
    df: DataFrame, table: Table, as_of: datetime, id_expr: Column | None = None
) -> DataFrame:
    """Select the columns of ``table``, filling missing ones with defaults. Nulls are preserved.

    Missing IDs are generated by ``id_expr``. If it is omitted they are random UUIDs, so write the
    rows before joining on them.
    """
    id_expr = uuid() if id_expr is None else id_expr
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    filled_df = df.withColumns(
        {field.name: default_value(field, as_of, id_expr) for field in missing_fields}
    )
    return filled_df.select(table.columns)


def find_rows_to_insert(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Return one source row per key missing from the target: the smallest, compared by column."""
    value_cols = [column for column in source_df.columns if column != key]
    deduplicated_df = source_df.groupBy(key).agg(
        F.min(struct(*value_cols)).alias("_row")
    )
    return deduplicated_df.join(target_df.select(key), key, "left_anti").select(
        key, "_row.*"
    )


def insert_if_absent(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Insert rows with new keys. Existing rows are left unchanged, so the insert is idempotent."""
    return target_df.unionByName(find_rows_to_insert(target_df, source_df, key))


def update_by_key(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Overwrite the columns present in ``updates_df``, nulls included, in rows with a matching key.

    Both DataFrames must be unique by key. Updates for keys missing from the target are ignored.
    """
    update_cols = [column for column in updates_df.columns if column != key]
    candidates_df, unchanged_df = split_by_bloom_filter(target_df, updates_df, key)
    joined_df = candidates_df.join(
        updates_df.select(key, struct(*update_cols).alias("_new")), key, "left"
    )
    is_matched = col("_new").isNotNull()
    updated_df = joined_df.withColumns(
        {
            name: when(is_matched, col("_new")[name]).otherwise(col(name))
            for name in update_cols
        }
    )
    return unchanged_df.unionByName(updated_df.drop("_new"))


def delete_by_key(target_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Delete rows that match ``keys_df`` on all of its columns. ``keys_df`` must be distinct."""
    candidates_df, unchanged_df = split_by_bloom_filter(
        target_df, keys_df, keys_df.columns
    )
    return unchanged_df.unionByName(
        skew_safe_join(candidates_df, keys_df, keys_df.columns, "left_anti")
    )


def increment_totals(
    totals_df: DataFrame, increments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updated totals for only those keys that appear in ``increments_df``."""
    sum_exprs = (
        F.sum(column).alias(column)
        for column in totals_df.columns
        if column not in keys
    )
    return (
        union_by_name([totals_df, increments_df.withColumn("_added", lit(True))])
        .groupBy(*keys)
        .agg(*sum_exprs, bool_or("_added").alias("_added"))
        .where("_added")
        .drop("_added")
    )
