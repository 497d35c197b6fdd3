"""Strict JSON parsing for string columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)

from subtally.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one valid JSON value of any type."""
    return coalesce(_parse_strict_json(text, "string", lambda _: lit(True)), lit(False))


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of strings; null if the text is not a JSON object.

    Explicit null fields are included in the map; omitted fields are not.
    """
    return _parse_strict_json(text, "map<string,string>", lambda fields: fields)


def json_string_field(text: ColumnOrName, field: str) -> Column:
    """Extract a top-level string field from a JSON object; null if missing or of another type."""
    return _extract_typed_field(text, field, "STRING", "string")


def json_number_field(text: ColumnOrName, field: str, data_type: str) -> Column:
    """Extract a top-level numeric JSON field; null if missing, of another type or out of range."""
    return _extract_typed_field(text, field, "BIGINT|DECIMAL|DOUBLE", data_type)


def _extract_typed_field(
    text: ColumnOrName, field: str, type_pattern: str, data_type: str
) -> Column:
    def cast_field(fields: Column) -> Column:
        has_expected_type = schema_of_variant(fields[field]).rlike(f"^({type_pattern})")
        return when(has_expected_type, try_variant_get(fields[field], "$", data_type))

    return _parse_strict_json(text, f"struct<`{field}`:variant>", cast_field, field)


def _parse_strict_json(
    text: ColumnOrName,
    schema: str,
    transform_fn: Callable[[Column], Column],
    sentinel_field: str = "end",
) -> Column:
    """Parse the text once and apply ``transform_fn``; null unless it is exactly one JSON value.

    Spark stops at the end of the first value and would accept '{} junk'. To force a full parse,
    the text is wrapped in an array and followed by a sentinel: its own digest, which it cannot
    contain. The digest is stored under ``sentinel_field`` in an object so that it also parses as
    ``schema``.
    """
    digest = md5(text)
    wrapped = concat(
        lit("["), text, lit(f',{{"{sentinel_field}":"'), digest, lit('"}]')
    )
    parsed = from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)

    def validate_and_unwrap(pair: Column) -> Column:
        is_fully_parsed = (array_size(pair) == 2) & get(pair, 1).cast(
            "string"
        ).contains(digest)
        return when(is_fully_parsed, transform_fn(get(pair, 0)))

    return get(transform(array(parsed), validate_and_unwrap), 0)
