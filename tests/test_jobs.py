"""Tests for batch job output, idempotency and failure recovery."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from subtally.metrics.queries import mrr_summary
from subtally.plans import loads, publishing, rebuild, summaries
from subtally.plans.publishing import publish_metrics
from subtally.quality.queries import (
    audit_stored_tables,
    reconcile_prorations,
)
from subtally.schema import INVOICES, STORED_TABLES
from subtally.sources.books import Books
from tests.support import (
    STANDARD_PLANS,
    assert_same_rows,
    at,
    make_inbound_record,
    land_file,
    shown,
    write_source_tables,
)

ONE_CUSTOMER = {
    "plans": STANDARD_PLANS,
    "customers": [("c", "Acme", "acme@mail.example", None, "2025-01-01")],
    "subscriptions": [("s", "c", "basic", "active", "monthly", "2025-01-01")],
    "invoices": [("i", "s", "c", 199, "ZAR", "void", "2025-01-01", "2025-01-31")],
}


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def source_with(tmp_path):
    return lambda **tables: write_source_tables(
        tmp_path / "source", **{**ONE_CUSTOMER, **tables}
    )


def assert_same_tables(actual: Books, expected: Books):
    for table in STORED_TABLES.values():
        assert_same_rows(actual.read(table), expected.read(table))


@pytest.mark.parametrize(
    "job",
    [
        loads.load_inbound_records,
        loads.merge_subscription_changes,
        rebuild.lifecycle_load,
    ],
)
def test_job_satisfies_constraints_and_is_idempotent(spark, medium_books, target, job):
    job(spark, medium_books, target)
    first_snapshot = Books.open(spark, target)
    assert shown(audit_stored_tables(spark, target).where("violations > 0")) == []
    job(spark, medium_books, target)
    assert_same_tables(Books.open(spark, target), first_snapshot)


def test_load_accepts_out_of_order_records_and_quarantines_invalid_ones(
    spark, tmp_path, target
):
    records = [
        make_inbound_record(1, "subscriptions", id="s", customer_id="c", plan_id="p"),
        make_inbound_record(2, "subscriptions", id="t", customer_id="d", plan_id="p"),
        make_inbound_record(
            3, "customers", id="c", name="Acme", email="same@mail.example"
        ),
        make_inbound_record(
            4, "customers", id="d", name="Dune", email="same@mail.example"
        ),
        make_inbound_record(
            5, "plans", id="p", name="P", price_monthly="9.995", price_annual="99"
        ),
    ]
    land_file(tmp_path, "inbound_records", records * 2)
    loads.load_inbound_records(spark, str(tmp_path), target, at("2025-12-24"))
    books = Books.open(spark, target)
    assert shown(books.plans) == ["p P 10.00 99.00 1"]
    assert shown(books.subscriptions) == [
        "s c p active monthly 2025-12-24T00:00 None None"
    ]
    assert books.payments.isEmpty()
    assert sorted(
        shown(books.read(loads.LOAD_QUARANTINE), "record_id", "reason", "payload")
    ) == [
        f"2 orphan {records[1][3]}",
        f"4 duplicate {records[3][3]}",
    ]

    late_record = make_inbound_record(6, "subscriptions", customer_id="c", plan_id="p")
    land_file(tmp_path, "inbound_records", [late_record])
    outcomes_df = loads.load_inbound_records(spark, str(tmp_path), target).orderBy(
        "record_id"
    )
    assert (
        shown(outcomes_df, "outcome")
        == "loaded orphan loaded duplicate loaded loaded".split()
    )
    assert Books.open(spark, target).subscriptions.count() == 2


def test_merge_quarantines_rejected_records_with_reason(spark, source_with, target):
    records = [
        make_inbound_record(1, "subscriptions", "update", id="new", status="paused"),
        make_inbound_record(
            2, "subscriptions", id="new", customer_id="c", plan_id="pro"
        ),
        make_inbound_record(
            3, "subscriptions", id="new", customer_id="c", plan_id="basic"
        ),
        make_inbound_record(4, "subscriptions", id="s", customer_id="c", plan_id="pro"),
        make_inbound_record(5, "subscriptions", "update", id="nobody", status="paused"),
        make_inbound_record(6, "subscriptions", "update", id="s", status=None),
        make_inbound_record(7, "subscriptions", "update", status="paused"),
    ]
    source = source_with(inbound_records=records)
    for _ in range(2):
        loads.merge_subscription_changes(spark, source, target)
        books = Books.open(spark, target)
        assert sorted(shown(books.subscriptions, "id", "plan_id", "status")) == [
            "new pro paused",
            "s basic active",
        ]
        assert sorted(
            shown(books.read(loads.MERGE_QUARANTINE), "record_id", "reason")
        ) == [
            "3 duplicate",
            "4 duplicate",
            "5 unmatched",
            "6 null_value",
            "7 missing_id",
        ]


def test_rebuild_resumes_after_failure_in_each_stage(
    spark, small_books, tmp_path, target, monkeypatch
):
    rebuild.lifecycle_load(spark, small_books, str(tmp_path / "undisturbed"))
    original_publish, attempts = Books._publish, []

    def fail_once_per_stage(books, tables, progress):
        if progress:
            attempts.append(progress["lifecycle_load"][1])
            if attempts.count(attempts[-1]) == 1:
                raise ConnectionError("stopped after the writes and before the commit")
        return original_publish(books, tables, progress)

    monkeypatch.setattr(Books, "_publish", fail_once_per_stage)
    for completed_stages in range(len(rebuild.STAGES)):
        with pytest.raises(ConnectionError):
            rebuild.lifecycle_load(spark, small_books, target)
        assert Books.open(spark, target).read_or_empty(INVOICES).isEmpty() == (
            completed_stages < 2
        )
    rebuild.lifecycle_load(spark, small_books, target)

    assert attempts == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6]
    assert_same_tables(
        Books.open(spark, target), Books.open(spark, tmp_path / "undisturbed")
    )


def test_rebuild_rejects_source_as_target(spark, source_with):
    source = source_with()
    with pytest.raises(ValueError, match="target of its own"):
        rebuild.lifecycle_load(spark, source, source)


def test_refresh_upserts_only_changed_months_and_is_idempotent(
    spark, source_with, target
):
    def make_late_payment(record_id, **fields):
        return make_inbound_record(
            record_id, "payments", invoice_id="i", customer_id="c", amount="7", **fields
        )

    source = source_with(
        payments=[
            (n, "i", "c", 100, None, "succeeded", f"2025-0{n}-09") for n in (1, 2)
        ],
        inbound_records=[
            make_late_payment(1, processed_at="2025-02-01T01:00:00+02:00")
        ],
    )
    for _ in range(2):
        assert shown(summaries.refresh_monthly_revenue(spark, source, target)) == [
            "2025-01-01 2 107.00 1 7.00",
            "2025-02-01 1 100.00 0 0.00",
        ]
    upserts = Books.open(spark, target).tables["monthly_revenue"].upserts
    upserted_months = [
        shown(spark.read.parquet(f"{target}/{path}"), "month") for path in upserts
    ]
    assert upserted_months == [["2025-01-01"], []]


@pytest.mark.parametrize("refreshed_first", [True, False])
def test_refresh_does_not_double_count_loaded_payment(
    spark, source_with, target, refreshed_first
):
    source = source_with(
        payments=[("p", "i", "c", 100, None, "succeeded", "2026-01-01")]
    )
    summaries.refresh_monthly_revenue(spark, source, target)
    inbound_payment = make_inbound_record(
        1, "payments", invoice_id="i", customer_id="c", amount="7"
    )
    land_file(source, "inbound_records", [inbound_payment])
    if refreshed_first:
        summaries.refresh_monthly_revenue(spark, source, target)
    loads.load_inbound_records(spark, source, source)
    refreshed_df = summaries.refresh_monthly_revenue(spark, source, target)
    assert shown(refreshed_df, "total_payments", "revenue") == ["2 107.00"]


def test_failed_publish_preserves_previous_output(
    spark, source_with, target, monkeypatch
):
    def read_published_files():
        return {
            path: path.read_bytes()
            for path in Path(target).rglob("*")
            if path.is_file()
        }

    def export_or_fail(df, output_dir, original_export=publishing.export_json):
        original_export(df, output_dir)
        if "nrr_pct" in df.columns:
            raise ConnectionError("failure staged by the test")

    source = source_with()
    publish_metrics(spark, source, target)
    previous_files = read_published_files()
    land_file(
        source, "subscriptions", [("t", "c", "pro", "active", "monthly", "2024-12-01")]
    )
    monkeypatch.setattr(publishing, "export_json", export_or_fail)
    with pytest.raises(ConnectionError):
        publish_metrics(spark, source, target)
    assert read_published_files() == previous_files


def test_republishing_overwrites_each_report(spark, source_with, target):
    def read_report(report_name):
        lines = Path(target, report_name, "records.json").read_text().splitlines()
        return [json.loads(line) for line in lines]

    source = source_with()
    publish_metrics(spark, source, target, at("2025-01-31"))
    assert read_report("ltv") == [
        {
            "name": "Acme",
            "country": None,
            "plan": "Basic",
            "status": "active",
            "lifetime_revenue": 0,
            "total_payments": 0,
            "months_as_customer": 1,
        }
    ]
    land_file(
        source, "subscriptions", [("t", "c", "pro", "active", "monthly", "2024-12-01")]
    )
    publish_metrics(spark, source, target)
    assert read_report("mrr") == [{"mrr": 698, "arr": 8376, "active_subscriptions": 2}]
    assert [record["month"] for record in read_report("churn")] == [
        "2024-12-01",
        "2025-01-01",
    ]
    assert len(list(Path(target).glob("*/[!.]*"))) == 6
