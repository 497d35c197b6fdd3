"""Tests that streaming results are independent of arrival order, batch size, restarts and crashes."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from subtally.cli import COMMANDS
from subtally.definitions import sql_definitions
from subtally.sources import books as store
from subtally.sources.books import Books
from subtally.streaming import inbound as inbound_streams
from subtally.streaming import settlement
from subtally.streaming.events import stream_customer_state
from subtally.streaming.runner import Pace
from tests.awkward_books import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_inbound_record,
    land_file,
    run_sql,
    shown,
    write_source_tables,
)

STREAM_SOURCE_TABLES = {
    "stream_customer_state": ["customer_events"],
    "stream_mrr_movement": ["customer_events"],
    "stream_revenue_by_country": ["payments"],
    "stream_payment_failure_rate": ["payments"],
    "stream_invoice_settlement": ["invoices", "payments"],
    "stream_ingest_payments": ["inbound_records"],
    "stream_live_mrr": ["inbound_records"],
}
INVOICE = (
    "i",
    "s",
    "c",
    100,
    "ZAR",
    "unpaid",
    "2025-01-01",
    "2025-01-31",
    None,
    "2025-01-01",
)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_matches_sql_definition_despite_out_of_order_data_and_crashes(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(0)
    streamed_tables = {table: tables.pop(table) for table in STREAM_SOURCE_TABLES[name]}
    for rows in streamed_tables.values():
        rng.shuffle(rows)
    source = write_source_tables(tmp_path / "source", **tables)
    target = str(tmp_path / "target")
    original_publish = Books._publish
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 1)

    def land_and_run(chunk_index):
        for table, rows in streamed_tables.items():
            land_file(source, table, rows[chunk_index::3])
        return COMMANDS[name](spark, source, target, pace=Pace(files_per_batch=1))

    def make_failing_publish(batch_id, after_commit):
        def failing_publish(books, written, progress):
            should_fail = batch_id in progress.values()
            should_commit = after_commit or not should_fail
            committed = (
                original_publish(books, written, progress) if should_commit else None
            )
            if should_fail:
                raise ConnectionError("crash staged by the test")
            return committed

        return failing_publish

    for chunk_index, after_commit in enumerate([True, False]):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged"
        ):
            patch.setattr(
                Books, "_publish", make_failing_publish(chunk_index + 1, after_commit)
            )
            land_and_run(chunk_index)
    assert_same_rows(land_and_run(2), run_sql(source, sql_definitions()[name]))


def test_late_record_with_lower_record_id_replaces_ingested_payment(spark, tmp_path):
    source = write_source_tables(
        tmp_path / "source", customers=[("c",)], invoices=[INVOICE]
    )
    target = str(tmp_path / "target")
    for record_id in (5, 2, 5):
        fields = {
            "id": "p",
            "invoice_id": "i",
            "customer_id": "c",
            "amount": str(record_id),
        }
        land_file(
            source,
            "inbound_records",
            [make_inbound_record(record_id, "payments", **fields)],
        )
        inbound_streams.stream_ingest_payments(spark, source, target)
    books = Books.open(spark, target)
    assert shown(books.read(inbound_streams.INGESTED_PAYMENTS), "id", "amount") == [
        "p 2.00"
    ]
    quarantined_df = books.read(inbound_streams.PAYMENT_QUARANTINE)
    assert shown(quarantined_df, "record_id", "reason") == ["5 duplicate"]


def test_early_payment_is_buffered_and_open_invoice_becomes_overdue(spark, tmp_path):
    payment = ("p", "i", "c", 60, None, "succeeded", "2025-01-02")
    source = write_source_tables(tmp_path / "source", payments=[payment])
    target = str(tmp_path / "target")

    def run_settlement(as_of):
        settlements_df = settlement.stream_invoice_settlement(
            spark, source, target, at(as_of)
        )
        buffered_count = (
            Books.open(spark, target).read(settlement.EARLY_PAYMENTS).count()
        )
        return shown(settlements_df, "collected", "state"), buffered_count

    assert run_settlement("2025-01-03") == ([], 1)
    land_file(source, "invoices", [INVOICE])
    assert run_settlement("2025-01-04") == (["60.00 open"], 0)
    assert run_settlement("2025-01-13") == (["60.00 overdue"], 0)


@pytest.mark.usefixtures("at_both_sizes")
def test_settlement_handles_rows_that_violate_constraints(spark, tmp_path):
    def make_invoice(invoice_id, amount=100, status="unpaid", created_at="2025-01-01"):
        return invoice_id, "s", "c", amount, "ZAR", status, None, None, None, created_at

    def make_payment(
        invoice_id, amount=30, status="succeeded", processed_at="2025-01-02"
    ):
        return "p", invoice_id, "c", amount, None, status, processed_at

    # Synthetic invalid rows: null or duplicate IDs and missing required values.
    invoices = [
        *map(make_invoice, [None, "twice", "twice", "also void", "plain"]),
        make_invoice("also void", status="void"),
        make_invoice("free", amount=0),
        make_invoice("unpriced", amount=None),
        make_invoice("undated", created_at=None),
    ]
    payments = [
        *map(
            make_payment,
            [None, "twice", "also void", "free", "unpriced", "unknown", "unknown"],
        ),
        make_payment("plain", amount=None),
        make_payment("plain", processed_at=None),
        make_payment("plain", processed_at="2025-01-13 00:00:00.000001"),
        make_payment("plain", status="failed", processed_at="2025-01-13"),
    ]
    source = write_source_tables(
        tmp_path / "source", invoices=invoices, payments=payments
    )
    target = str(tmp_path / "target")
    settlement.stream_invoice_settlement(spark, source, target)
    land_file(
        source,
        "payments",
        [make_payment(key, 1) for key in (None, "twice", "also void", "free")],
    )
    settlements_df = settlement.stream_invoice_settlement(spark, source, target)
    assert sorted(
        shown(settlements_df, "invoice_id", "collected", "failed_attempts")
    ) == [
        "None 0.00 0",
        "also void 31.00 0",
        "plain 0.00 1",
        "twice 62.00 0",
        "twice 62.00 0",
    ]
    books = Books.open(spark, target)
    assert sorted(shown(books.read(settlement.NON_COLLECTIBLE_INVOICES))) == [
        "also void",
        "free",
    ]
    unmatched_invoice_ids = shown(books.read(settlement.EARLY_PAYMENTS), "invoice_id")
    assert sorted(unmatched_invoice_ids) == [
        "undated",
        "unknown",
        "unknown",
        "unpriced",
    ]


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    signup = (1, "c", "signup", None, "pro", "2025-01-01")
    source = write_source_tables(tmp_path, customer_events=[signup])
    target = str(tmp_path / "target")
    stream_customer_state(spark, source, target)
    late_file = land_file(
        source, "customer_events", [(2, "c", "churn", "pro", None, "2025-02-01")]
    )
    one_year_ago = time.time() - 365 * 86_400
    os.utime(late_file, (one_year_ago, one_year_ago))
    assert shown(stream_customer_state(spark, source, target), "state") == ["churned"]


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    source = write_source_tables(
        tmp_path, customer_events=[(1, "c", "signup", None, "pro", "2025-01-01")]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_customer_state, spark, source, pace=Pace(interval="1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            land_file(
                source,
                "customer_events",
                [(2, "c", "churn", "pro", None, "2025-02-01")],
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert shown(future.result(), "state", "churns") == ["churned 1"]
