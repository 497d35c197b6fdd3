"""Tests for CLI options, output and exit codes."""

import json

import pytest

from subtally.cli import COMMANDS, EXIT_CANNOT_RUN, EXIT_CHECK_FAILED, main
from subtally.sources.books import Books
from subtally.streaming.payments import FAILURE_RATES
from tests.support import STANDARD_PLANS, write_source_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def books(tmp_path):
    return write_source_tables(
        tmp_path / "books",
        plans=STANDARD_PLANS,
        subscriptions=[
            ("s", "c", "pro", "active", "monthly", "2025-01-01", "2025-06-01")
        ],
        payments=[("p", "i", "c", 499, "card", "succeeded", "2025-01-02")],
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())


def test_report_prints_to_stdout(books, capsys):
    assert main(["mrr_summary", "--source", books]) == 0
    assert "|499.00|5988.00|1" in capsys.readouterr().out


def test_report_respects_as_of_and_output_options(books, tmp_path):
    options = ["--as-of", "2025-06-01T01:00+02:00", "--output", str(tmp_path / "out")]
    assert (
        main(["future_cancellations", "--source", books, "--format", "json", *options])
        == 0
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert json.loads(part_file.read_text())["id"] == "s"


def test_stream_writes_to_target(spark, books):
    options = ["--source", books, "--target", books, "--files-per-batch", "1"]
    assert main(["stream_payment_failure_rate", *options]) == 0
    assert Books.open(spark, books).read(FAILURE_RATES).count() == 7


def test_exit_code_reports_failed_check(books, capsys):
    assert main(["reconcile_payment_statuses", "--source", books]) == 0
    assert main(["data_test_suite", "--source", books]) == EXIT_CHECK_FAILED
    assert "payments_have_invoices" in capsys.readouterr().out


def test_missing_table_is_reported_without_traceback(tmp_path, caplog):
    assert main(["mrr_summary", "--source", str(tmp_path)]) == EXIT_CANNOT_RUN
    assert "Table subscriptions is missing" in caplog.text


@pytest.mark.parametrize(
    "query", ["SELECT mistake FROM plans", "SELECT raise_error('mistake')"]
)
def test_query_error_exit_code_differs_from_failed_check(books, caplog, query):
    assert main(["run_sql", "--source", books, "--query", query]) == EXIT_CANNOT_RUN
    assert "mistake" in caplog.text
