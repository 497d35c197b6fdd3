"""Boundary-condition tests for reports, using a few synthetic rows and hand-computed results."""

import pytest

from subtally.cli import COMMANDS
from tests.support import (
    STANDARD_PLANS,
    make_inbound_record,
    shown,
    write_source_tables,
)

PERIOD = "2025-10-01", "2025-10-31"
ROWS = {
    "plans": STANDARD_PLANS,
    "customers": [
        (key, key, f"{key}@example.com", "ZA", "2025-01-01") for key in "abcd"
    ],
    "subscriptions": [
        ("a1", "a", "pro", "active", "monthly", "2025-10-01"),
        ("b1", "b", "basic", "cancelled", "monthly", "2025-10-31T23:59", "2025-12-01"),
        ("c1", "c", "basic", "cancelled", "monthly", "2025-11-01", "2025-11-10"),
        ("c2", "c", "pro", "paused", "annual", "2025-11-20"),
    ],
    "invoices": [
        ("i1", "a1", "a", 199, "ZAR", "paid", *PERIOD, "2025-10-09", "2025-10-01"),
        ("i2", "b1", "b", 199, "ZAR", "unpaid", *PERIOD, None, "2025-10-01"),
        ("i3", "c1", "c", -5, "ZAR", "void", *PERIOD, "2025-11-02", "2025-10-01"),
    ],
    "payments": [
        ("p1", "i1", "a", 199, "card", "failed", "2025-10-01"),
        ("p2", "i1", "a", 199, "card", "succeeded", "2025-10-02"),
        ("p3", "i1", "a", 199, "card", "succeeded", "2026-02-01"),
        ("p4", "i2", "b", 199, "card", "refunded", "2025-11-01"),
        ("p5", "none", "nobody", 7, "card", "succeeded", "2025-11-01"),
    ],
    "customer_events": [
        ("e1", "a", "upgrade", "basic", "pro", "2025-11-01"),
        ("e2", "c", "churn", "basic", None, "2025-11-10"),
        ("e3", "c", "churn", "basic", None, "2025-11-10"),
        ("e4", "c", "reactivate", None, "pro", "2025-11-20"),
        ("e5", "a", "reactivate", None, "pro", "2025-11-21"),
    ],
    "plan_change_requests": [
        (1, "a1", "business", "2025-10-31", "2025-12-01"),
        (1, "a1", "business", "2025-10-31", "2025-12-01"),
        (2, "a1", "business", "2025-10-30T23:59", "2025-12-01"),
        (3, "a1", "basic", "2025-12-02", "2025-12-01"),
        (4, "a1", "basic", "2025-12-02T00:01", "2025-12-01"),
        (5, "b1", "business", "2025-12-01", "2025-12-01"),
        (6, "none", "pro", "2025-12-01", "2025-12-01"),
    ],
    "inbound_records": [
        *[
            make_inbound_record(
                1, "customers", id="e", name=None, email="a@example.com", country="ZAF"
            )
        ]
        * 2,
        make_inbound_record(2, "customers", id="e", email="A@example.com"),
        make_inbound_record(
            3,
            "payments",
            invoice_id="I1",
            customer_id="e",
            amount="99999999.995",
            status="",
        ),
        make_inbound_record(
            4, "payments", invoice_id="i1", amount="1e3", payment_method="Card"
        ),
        make_inbound_record(
            5, "payments", invoice_id="i1", customer_id="a", amount="99999999.994"
        ),
        make_inbound_record(6, "PAYMENTS", invoice_id="none", status="lost"),
    ],
}


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("boundaries"), **ROWS)


def test_explicit_nulls_and_missing_fields_are_counted_separately(spark, books):
    violations_df = COMMANDS["check_not_null"](spark, books).where(
        "explicit_nulls + missing > 0"
    )
    assert sorted(shown(violations_df)) == [
        "customers name 2 1 1",
        "payments customer_id 3 0 1",
    ]
