"""Column profiling and constraint audits for the stored tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    rtrim,
    struct,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.functions.json_text import is_json
from subtally.operators.joins import union_by_name
from subtally.schema import STORED_TABLES, TEXT, Field, Table


def strip_padding(df: DataFrame, table: Table) -> DataFrame:
    """Strip the trailing spaces that databases add to fixed-width columns."""
    padded_columns = (field.name for field in table.fields if field.blank_padded)
    return df.withColumns({column: rtrim(column) for column in padded_columns})


def profile_tables(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count and min/max string length in one pass per table."""

    def profile_column(table: Table, field: Field) -> Column:
        length = F.length(field.name) if field.type == TEXT else lit(None).cast("int")
        return struct(
            *_label_columns(table, field),
            *alias_columns(
                row_count=F.count("*"),
                null_count=F.count("*") - F.count(field.name),
                min_length=F.min(length),
                max_length=F.max(length),
            ),
        )

    return union_by_name(
        _aggregate_to_rows(
            strip_padding(stored[name], table),
            [profile_column(table, f) for f in table.fields],
        )
        for name, table in STORED_TABLES.items()
    )


def audit_tables(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Count the stored rows that violate each constraint of each column."""
    findings = []
    for name, table in STORED_TABLES.items():
        row_checks = [
            _violation_struct(table, field, rule, count_if(is_violated))
            for field in table.fields
            for rule, is_violated in _row_rules(field)
        ]
        findings.append(_aggregate_to_rows(stored[name], row_checks))
        findings.extend(
            _audit_key(stored, table, field) for field in table.fields if field.unique
        )
    return union_by_name(findings)


def _audit_key(stored: Mapping[str, DataFrame], table: Table, key: Field) -> DataFrame:
    """Check a unique column and all foreign keys that reference it in one shuffle."""
    foreign_keys = {
        f"{child.name}_{field.name}": (child, field)
        for child in STORED_TABLES.values()
        for field in child.fields
        if field.parent == table.name and key.name in table.key
    }
    columns = {"holders": (table, key), **foreign_keys}
    key_values = union_by_name(
        stored[source_table.name].select(
            *alias_columns(value=field.name, place=lit(index))
        )
        for index, (source_table, field) in enumerate(columns.values())
    )
    counts = (
        count_if(col("place") == index).alias(name)
        for index, name in enumerate(columns)
    )
    key_count = col("holders")
    checks = [
        _violation_struct(table, key, "unique", F.sum(when(key_count > 1, key_count)))
    ]
    for name, (child, field) in foreign_keys.items():
        orphan_count = F.sum(when(key_count == 0, col(name)))
        checks.append(_violation_struct(child, field, "foreign_key", orphan_count))
    return _aggregate_to_rows(key_values.dropna().groupBy("value").agg(*counts), checks)


def _row_rules(field: Field) -> Iterator[tuple[str, Column]]:
    """Yield the name and violation condition of each row-level constraint on a field."""
    value = col(field.name)
    if field.required:
        yield "required", value.isNull()
    if field.max_length:
        yield "max_length", F.length(value) > field.max_length
    if field.allowed:
        yield "allowed_values", ~value.isin(*field.allowed)
    if field.holds_json:
        yield "valid_json", value.isNotNull() & ~is_json(value)


def _label_columns(table: Table, field: Field) -> list[Column]:
    return alias_columns(table_name=lit(table.name), column_name=lit(field.name))


def _violation_struct(table: Table, field: Field, rule: str, count: Column) -> Column:
    violations = coalesce(count, lit(0))
    return struct(
        *_label_columns(table, field),
        *alias_columns(rule=lit(rule), violations=violations),
    )


def _aggregate_to_rows(df: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass and return one row per struct."""
    return df.agg(array(*aggregates).alias("results")).select(inline("results"))
