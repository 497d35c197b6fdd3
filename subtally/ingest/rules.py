"""Validation rules for writes, as expressions over the parsed payload in the map column ``fields``.

Each check is derived from a field's schema definition. The loader and the audits share these
checks, which keeps them consistent.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit, map_contains_key, when

from subtally.functions.json_text import is_json
from subtally.schema import DATE, INT, MONEY, TIMESTAMP, Field, Table

# Required string format for each type. A cast alone would be too permissive.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_FORMAT_PATTERNS = {
    MONEY: r"-?\d+(\.\d+)?",
    INT: r"-?\d+",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})",
}


def is_field_present(column: str) -> Column:
    """Check whether the payload contains the field, even as an explicit null."""
    return map_contains_key("fields", column)


def sent_text(field: Field) -> Column:
    """Return the field's raw string value, or null if it was omitted or sent as null."""
    return col("fields")[field.name]


def parse_field_value(field: Field) -> Column:
    """Cast the raw value to the field's type, returning null if unparseable or out of range."""
    if field.type not in _FORMAT_PATTERNS:
        return sent_text(field)
    return when(_has_valid_format(field), sent_text(field).try_cast(field.type))


def can_misfit(field: Field) -> bool:
    """Check whether the field has a format, JSON or length constraint that a value could violate."""
    return (
        field.type in _FORMAT_PATTERNS
        or field.holds_json
        or field.max_length is not None
    )


def field_rejection_reason(field: Field, value: Column) -> Column:
    """Return 'too_long', 'unreadable' or 'out_of_range' if the raw value is invalid, else null.

    Only applies to fields for which ``can_misfit`` is true. ``value`` is the parsed value.
    """
    raw_value = sent_text(field)
    if field.max_length is not None:
        return when(length(raw_value) > field.max_length, "too_long")
    if field.holds_json:
        return when(raw_value.isNotNull() & ~is_json(raw_value), "unreadable")
    reason = lit("unreadable")
    if field.type in (MONEY, INT):
        # A well-formed number that fails to cast has overflowed, whereas a well-formed date that
        # fails to cast is not a valid calendar date.
        reason = when(_has_valid_format(field), "out_of_range").otherwise(reason)
    return when(raw_value.isNotNull() & value.isNull(), reason)


def is_disallowed(field: Field) -> Column:
    """Check whether the raw value is outside the field's allowed values; null if it is null."""
    return ~sent_text(field).isin(*field.allowed)


def record_rejection_reason(table: Table) -> Column:
    """Return a record's most severe row-level validation error, or null if it has none.

    The record must also have the table's typed columns, with defaults applied. An update may omit
    any field; an insert may only omit fields that are optional or have a default.
    """
    is_full_row = col("op") != "update"
    bad_value_checks = (
        field_rejection_reason(f, col(f.name)).isNotNull()
        for f in table.fields
        if can_misfit(f)
    )
    required_columns = (field.name for field in table.fields if field.required)
    null_checks = (
        col(name).isNull() & (is_full_row | is_field_present(name))
        for name in required_columns
    )
    return (
        when(col("fields").isNull(), "malformed")
        .when(_any_of(bad_value_checks), "bad_value")
        .when(_any_of(null_checks), "null_value")
        .when(
            _any_of(is_disallowed(field) for field in table.fields if field.allowed),
            "bad_enum",
        )
    )


def _has_valid_format(field: Field) -> Column:
    return sent_text(field).rlike(rf"\A{_FORMAT_PATTERNS[field.type]}\z")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
