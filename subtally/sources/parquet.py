"""Parquet scans and appends with schema enforcement."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from subtally.schema import SchemaError, Table
from subtally.sources.files import FileSystemClient


def verify_schema(spark: SparkSession, table: Table, path: str) -> None:
    """Raise ``SchemaError`` unless the files at ``path`` have the table's columns and types.

    Without this check, reading with an explicit schema silently fills missing columns with nulls.
    """
    fs = FileSystemClient(spark)
    if not fs.exists(path):
        raise SchemaError(f"Table {table.name} is missing: there is nothing at {path}")
    actual_types = _read_column_types(spark, path, fs.modified_at(path))
    mismatches = [
        f"column {field.name} is {actual_types.get(field.name, 'missing')}, expected {field.type}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaError(f"Table {table.name} at {path}: {'; '.join(mismatches)}")


@lru_cache(maxsize=256)
def _read_column_types(
    spark: SparkSession, path: str, _modified_at: int
) -> dict[str, str]:
    """Return column types, cached by modification time because reading a footer runs a Spark job."""
    # Timestamps written without a time zone are read as UTC.
    return {
        name: dtype.removesuffix("_ntz")
        for name, dtype in spark.read.parquet(path).dtypes
    }


def scan(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read all paths with the table's schema. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        # The filter lets the optimizer detect the empty relation and eliminate joins against it.
        return spark.createDataFrame([], table.ddl).where(lit(False))
    return spark.read.schema(table.ddl).parquet(*paths).select(table.columns)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
            for field in table.fields
        )
    )


def append_rows(df: DataFrame, table: Table, path: str) -> None:
    """Append rows to a Parquet folder, creating it if it does not exist."""
    conform_to_schema(df, table).write.mode("append").parquet(path)
