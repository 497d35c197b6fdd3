"""Publish the dashboard reports as static JSON Lines files for web servers and other consumers."""

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType, StructField, StructType

from subtally.functions.columns import alias_columns
from subtally.functions.dates import DEFAULT_AS_OF
from subtally.metrics.dashboard import DashboardReports
from subtally.operators.joins import union_by_name
from subtally.schema import MONEY_TOTAL, TEXT
from subtally.session import run_concurrently, new_scratch_path
from subtally.sources.books import Books
from subtally.sources.files import FileSystemClient
from subtally.sources.json_records import export_json, read_numbered_records

RECORDS_FILE = "records.json"


def publish_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the six reports to ``<target>/<report>/records.json``, one JSON object per line.

    All six are computed before any file is replaced, and each file is replaced whole. Returns what
    a reader finds there: one row per report, record and field.
    """
    dashboard = DashboardReports(Books.open(spark, source), as_of)
    reports = {
        "mrr": dashboard.summary,
        "churn": dashboard.churn,
        "ltv": dashboard.top.drop(
            "position", "id", "billing_cycle", "start_date", "end_date"
        ),
        "arpu": dashboard.arpu,
        "nrr": dashboard.nrr,
        "mrr-movement": dashboard.movement,
    }
    target = target or new_scratch_path(spark, "published")
    _write_report_files(spark, reports, target)
    return union_by_name(
        _read_published_report(spark, target, name, df.schema)
        for name, df in reports.items()
    )


def _write_report_files(
    spark: SparkSession, reports: Mapping[str, DataFrame], target: str
) -> None:
    """Write each report to a hidden staging directory beside its file, then move all into place."""
    fs = FileSystemClient(spark)
    run_id = uuid.uuid4().hex
    staging_dirs = {name: f"{target}/{name}/_draft-{run_id}" for name in reports}

    def write_to_staging(name: str) -> None:
        # A report has at most one row per month or plan, so a single file fits it and keeps its order.
        export_json(reports[name].coalesce(1), staging_dirs[name])

    try:
        run_concurrently(spark, write_to_staging, [*reports])
        for name, staging_dir in staging_dirs.items():
            (part_file,) = fs.names(staging_dir)
            fs.move(
                f"{staging_dir}/{part_file}",
                f"{target}/{name}/{RECORDS_FILE}",
                replace=True,
            )
    finally:
        for staging_dir in staging_dirs.values():
            fs.remove_folder(staging_dir)


def _read_published_report(
    spark: SparkSession, target: str, report: str, schema: StructType
) -> DataFrame:
    def build_field_struct(field: StructField) -> Column:
        value = col("record")[field.name]
        null_value = lit(None)
        is_numeric = isinstance(field.dataType, NumericType)
        number_value, text_value = (
            (value, null_value) if is_numeric else (null_value, value)
        )
        return struct(
            *alias_columns(
                field=lit(field.name),
                number_value=number_value.cast(MONEY_TOTAL),
                text_value=text_value.cast(TEXT),
            )
        )

    records_df = read_numbered_records(
        spark, f"{target}/{report}/{RECORDS_FILE}", schema
    )
    unpivoted_fields = inline(array(*map(build_field_struct, schema.fields)))
    return records_df.select(lit(report).alias("report"), "position", unpivoted_fields)
