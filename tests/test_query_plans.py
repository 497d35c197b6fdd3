"""Tests for the physical plan properties that determine how the reports scale."""

import re

import pytest

from subtally.cli import COMMANDS
from tests.support import NO_BROADCASTS, physical_plan, settings

REPORTS = [
    name
    for name, function in COMMANDS.items()
    if function.__module__.endswith(".queries")
]


def iter_plan_nodes(plan):
    yield plan
    for child_index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(child_index))


def shuffled_columns(df):
    """Return a mapping of column names to types for each shuffle in the DataFrame's plan."""
    plan = df._jdf.queryExecution().executedPlan().initialPlan()
    return [
        {field.name(): field.dataType().typeName() for field in node.schema().fields()}
        for node in iter_plan_nodes(plan)
        if node.nodeName() == "Exchange"
    ]


@pytest.fixture(scope="module", params=REPORTS)
def planned(request, spark, small_books):
    """Return a report's name and physical plan, with broadcasts disabled to simulate large tables."""
    with settings(spark, NO_BROADCASTS):
        report_df = COMMANDS[request.param](spark, small_books)
        return request.param, report_df._jdf.queryExecution().executedPlan()


def test_null_safe_joins_shuffle_both_sides_for_aqe_skew_handling(planned):
    _, plan = planned
    for node in iter_plan_nodes(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ):
        if (
            node.nodeName() == "SortMergeJoin"
            and "isnull" in node.leftKeys().toString()
        ):
            inputs = [
                side.children().head().nodeName()
                for side in (node.left(), node.right())
            ]
            assert inputs == ["Exchange", "Exchange"], node.leftKeys().toString()


def test_top_customers_by_country_applies_group_limit_before_shuffle(
    spark, small_books
):
    plan = physical_plan(COMMANDS["top_customers_by_country"](spark, small_books))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_revenue_cube_shuffles_payment_rows_once_without_timestamps(spark, small_books):
    with settings(spark, NO_BROADCASTS):
        shuffles = shuffled_columns(COMMANDS["revenue_cube"](spark, small_books))
    assert sum("amount" in columns for columns in shuffles) == 1
    assert not any("timestamp" in columns.values() for columns in shuffles)


@pytest.mark.parametrize(
    ("name", "pushed_filter", "columns"),
    [
        (
            "mrr_summary",
            "EqualTo(status,active)",
            ["plan_id", "status", "billing_cycle"],
        ),
        (
            "revenue_by_country",
            "EqualTo(status,succeeded)",
            ["customer_id", "amount", "status"],
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_books, name, pushed_filter, columns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(COMMANDS[name](spark, small_books))
    (scan,) = (line for line in plan.splitlines() if pushed_filter in line)
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [("kpi_snapshot", "subscriptions", 2), ("data_test_suite", "payments", 1)],
)
def test_reports_avoid_redundant_table_scans(spark, small_books, name, table, scans):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert (
            physical_plan(COMMANDS[name](spark, small_books)).count(f"/{table}.parquet")
            == scans
        )


@pytest.mark.parametrize("name", ["apply_defaults", "check_enums", "check_not_null"])
def test_json_payload_is_parsed_once(spark, small_books, name):
    assert physical_plan(COMMANDS[name](spark, small_books)).count("from_json") == 1
