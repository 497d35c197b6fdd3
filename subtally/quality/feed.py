"""Audits of inbound insert records, one per constraint type.

The loader reports only a record's most severe violation. These audits list every invalid field to
help fix the feed. They cover inserts that target a known table and have a JSON object as payload.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_filter,
    map_keys,
    struct,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.ingest.records import filter_inserts, parse_payload
from subtally.ingest.rules import (
    can_misfit,
    is_disallowed,
    field_rejection_reason,
    sent_text,
    parse_field_value,
)
from subtally.operators.joins import skew_safe_join, union_by_name
from subtally.operators.sieve import apply_bloom_filter
from subtally.schema import PARENT_TABLES, STORED_TABLES, TEXT, Field, Table
from subtally.session import stage

_FIELD_KEY = ("record_id", "table_name", "column_name")

FieldFilter = Callable[[Field], object]
FieldExpression = Callable[[Field], Column]


def check_not_null(feed: DataFrame) -> DataFrame:
    """Count, per required column, the records that set it to null or omit it with no default."""

    def build_requirement(field: Field) -> Column:
        has_default = lit(field.default is not None)
        return struct(
            *alias_columns(column_name=lit(field.name), has_default=has_default)
        )

    requirements = _build_field_array(lambda field: field.required, build_requirement)
    required_names = requirements["column_name"]
    fields = col("fields")
    null_keys = map_keys(map_filter(fields, lambda _, text: text.isNull()))
    # Most records share a few patterns of null and omitted columns, so pre-aggregate by pattern.
    pattern_counts = (
        _get_records_to_audit(feed)
        .groupBy(
            "table_name",
            *alias_columns(
                nulled=array_intersect(required_names, null_keys),
                omitted=array_except(required_names, map_keys(fields)),
            ),
        )
        .agg(count_distinct("record_id").alias("alike"))
    )
    zero_counts = feed.sparkSession.range(1).select(
        *alias_columns(table_name=explode(lit([*STORED_TABLES])), alike=lit(0))
    )
    column_name = col("column_name")
    is_missing = array_contains("omitted", column_name) & ~col("has_default")
    return (
        union_by_name([pattern_counts, zero_counts])
        .select("*", inline(requirements))
        .groupBy("table_name", column_name)
        .agg(
            *alias_columns(
                records=F.sum("alike"),
                explicit_nulls=F.sum(
                    when(array_contains("nulled", column_name), col("alike"))
                ),
                missing=F.sum(when(is_missing, col("alike"))),
            )
        )
        .fillna(0)
    )


def check_enums(feed: DataFrame) -> DataFrame:
    """Return inbound values that are not among their column's allowed values."""
    values = _explode_field_values(
        feed, lambda field: field.allowed, is_disallowed=is_disallowed
    )
    return values.where("is_disallowed").select(*_FIELD_KEY, "value").distinct()


def check_type_bounds(feed: DataFrame) -> DataFrame:
    """Return inbound values that are too long, out of range or unparseable."""
    values = _explode_field_values(
        feed,
        can_misfit,
        problem=lambda field: field_rejection_reason(field, parse_field_value(field)),
    )
    violations = values.where(col("problem").isNotNull())
    return violations.select(*_FIELD_KEY, "problem", "value").distinct()


def check_unique(feed: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate values of unique columns across stored rows and inbound records combined."""
    inbound_values = stage(
        _explode_field_values(feed, lambda field: field.unique).distinct()
    )

    def get_stored_values(table: Table, field: Field) -> DataFrame:
        values = stored[table.name].select(
            *alias_columns(
                table_name=lit(table.name),
                column_name=lit(field.name),
                value=field.name,
            )
        )
        # Primary keys are unique within a stored table, so only keys in the feed can be duplicated.
        return (
            apply_bloom_filter(values, inbound_values, "value")
            if field.name in table.key
            else values
        )

    stored_values = (
        get_stored_values(table, f)
        for table in STORED_TABLES.values()
        for f in table.fields
        if f.unique
    )
    is_stored = col("record_id").isNull()
    return (
        union_by_name([inbound_values, *stored_values])
        .groupBy("table_name", "column_name", "value")
        .agg(
            *alias_columns(
                stored_rows=count_if(is_stored), feed_records=count_if(~is_stored)
            )
        )
        .where(
            col("value").isNotNull() & (col("stored_rows") + col("feed_records") > 1)
        )
    )


def check_foreign_keys(feed: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Return inbound foreign keys with no parent among stored rows or inbound records, valid or not."""
    keys = stage(
        _explode_field_values(
            feed,
            lambda field: field.parent or field.name == "id",
            parent=lambda field: lit(field.parent).cast(TEXT),
        )
    )
    foreign_keys = keys.where(col("parent").isNotNull())
    inbound_ids = keys.where(col("parent").isNull()).select(
        "value", *alias_columns(parent="table_name")
    )
    stored_ids = union_by_name(
        stored[name].select(*alias_columns(value="id", parent=lit(name)))
        for name in PARENT_TABLES
    )
    parent_ids = union_by_name(
        [inbound_ids.distinct(), apply_bloom_filter(stored_ids, foreign_keys, "value")]
    )
    return (
        skew_safe_join(foreign_keys, parent_ids, ["value", "parent"], "left_anti")
        .drop("parent")
        .distinct()
    )


def _get_records_to_audit(feed: DataFrame) -> DataFrame:
    """Return the parsed insert records for known tables.

    Redeliveries are kept; each audit deduplicates once it has reduced the columns or rows.
    """
    inserts = filter_inserts(feed).where(col("table_name").isin(*STORED_TABLES))
    return parse_payload(inserts).where(col("fields").isNotNull())


def _explode_field_values(
    feed: DataFrame, field_filter: FieldFilter, **extra_columns: FieldExpression
) -> DataFrame:
    """Return one row per record and selected field with a non-null ``value``, plus any extra columns."""

    def build_entry(field: Field) -> Column:
        extras = {
            name: build_column(field) for name, build_column in extra_columns.items()
        }
        return struct(
            *alias_columns(
                column_name=lit(field.name), value=sent_text(field), **extras
            )
        )

    entries = _get_records_to_audit(feed).select(
        "record_id", "table_name", inline(_build_field_array(field_filter, build_entry))
    )
    return entries.where(col("value").isNotNull())


def _build_field_array(
    field_filter: FieldFilter, build_entry: FieldExpression
) -> Column:
    """Build an array with one entry per selected field of the record's target table."""
    arrays = []
    for name, table in STORED_TABLES.items():
        if entries := [
            build_entry(field) for field in table.fields if field_filter(field)
        ]:
            arrays.append(when(col("table_name") == name, array(*entries)))
    return coalesce(*arrays)
