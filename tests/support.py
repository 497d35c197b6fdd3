"""Helpers for building small test datasets and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from subtally import schema
from subtally.functions.dates import to_utc
from subtally.operators.sieve import BLOOM_FILTER_WORDS_SETTING
from subtally.operators.skew import MAX_GROUP_ROWS_SETTING

TABLES = {
    table.name: table
    for table in vars(schema).values()
    if isinstance(table, schema.Table)
}

# Maps each column type to its Arrow type and a parser for test values written as strings.
_TYPES = {
    schema.TEXT: (pa.string(), str),
    schema.INT: (pa.int32(), int),
    schema.BIGINT: (pa.int64(), int),
    schema.MONEY: (pa.decimal128(10, 2), Decimal),
    schema.DATE: (pa.date32(), date.fromisoformat),
    schema.TIMESTAMP: (pa.timestamp("us", "UTC"), lambda text: at(text)),
}

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Forces large-scale code paths on small datasets: joins shuffle, skewed groups are split and
# Bloom filters return false positives.
LARGE_SCALE_SETTINGS = {
    **NO_BROADCASTS,
    MAX_GROUP_ROWS_SETTING: 10,
    BLOOM_FILTER_WORDS_SETTING: 2,
}

STANDARD_PLANS = [
    ("basic", "Basic", 199, 1990, 3),
    ("pro", "Pro", 499, 4990, 10),
    ("business", "Business", 999, 9990, 50),
]


def make_inbound_record(
    message_id: int, table: str, op: str = "insert", **fields: str | None
) -> tuple:
    """Build an inbound feed row with the given fields as its JSON payload."""
    return message_id, table, op, json.dumps(fields), "2025-12-01"


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime."""
    return to_utc(datetime.fromisoformat(text))


def arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Omitted fields are null."""
    table = TABLES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    columns = {}
    for field in table.fields:
        arrow_type, parse = _TYPES[field.type]
        values = (record.get(field.name) for record in records)
        parsed = [None if value is None else parse(str(value)) for value in values]
        columns[field.name] = pa.array(parsed, arrow_type)
    return pa.table(columns)


def write_source_tables(data_dir: Path, **rows_by_table: list) -> str:
    """Write each table and feed as an appendable Parquet directory, empty unless given rows."""
    for table_name in TABLES:
        land_file(data_dir, table_name, rows_by_table.pop(table_name, []))
    assert not rows_by_table, f"no such tables: {list(rows_by_table)}"
    return str(data_dir)


def land_file(data_dir: Path | str, table_name: str, rows: list) -> Path:
    """Add a Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(arrow_table(table_name, rows), table_dir / ".landing")
    return (table_dir / ".landing").rename(
        table_dir / f"part-{part_number:04d}.parquet"
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet source tables in a directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def shown(result: DataFrame, *columns: str) -> list[str]:
    """Format rows as space-separated strings, so comparisons also check decimal scale."""

    def format_value(value: object) -> str:
        return f"{value:%Y-%m-%dT%H:%M}" if isinstance(value, datetime) else str(value)

    rows = collect_records(result.select(*columns) if columns else result)
    return [" ".join(map(format_value, row.values())) for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats are compared within a tolerance."""

    def get_non_float_items(row: dict) -> tuple:
        return tuple(item for item in row.items() if not isinstance(item[1], float))

    actual_rows = collect_records(actual)
    expected_rows = collect_records(expected)
    actual_counts = Counter(map(get_non_float_items, actual_rows))
    expected_counts = Counter(map(get_non_float_items, expected_rows))
    assert (
        actual_counts == expected_counts
    ), f"surplus {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    expected_by_key = {get_non_float_items(row): row for row in expected_rows}
    for row in actual_rows:
        for column, value in row.items():
            if isinstance(value, float):
                expected_value = expected_by_key[get_non_float_items(row)][column]
                assert math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-7
                ), (row, expected_value)


@contextmanager
def settings(spark, values: dict[str, object]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. After an action on the DataFrame, this is the final plan."""
    return result._jdf.queryExecution().executedPlan().toString()
