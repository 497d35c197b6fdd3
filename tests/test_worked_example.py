"""Tests against hand-calculated results for seven fictional customers.

Acme cancels exactly on its one-month anniversary and reactivates exactly on its three-month one,
both clamped to month end. Cedar cancels in a month with no new subscriptions. Dune has a null
country and downgrades an annual plan on the 31st. Gale never subscribes.
"""

import pytest
from subtally.metrics import queries as metrics
from subtally.quality import queries as quality
from tests.support import STANDARD_PLANS, at, shown, write_source_tables

AS_OF = at("2024-07-01")

CUSTOMERS = [
    (customer_id, name, f"{name}@mail.example", country, "2024-01-01")
    for customer_id, (name, country) in enumerate(
        [
            ("Acme", "ZA"),
            ("Birch", "US"),
            ("Cedar", "ZA"),
            ("Dune", None),
            ("Elm", "GB"),
            ("Fir", "US"),
            ("Gale", "DE"),
        ],
        start=1,
    )
]
SUBSCRIPTIONS = [
    (1, 1, "basic", "cancelled", "monthly", "2024-01-31 10:00", "2024-02-29 10:00"),
    (2, 1, "pro", "active", "annual", "2024-04-30 10:00"),
    (3, 2, "business", "active", "monthly", "2024-01-10"),
    (4, 3, "pro", "cancelled", "annual", "2024-01-15", "2024-05-20"),
    (5, 4, "basic", "active", "annual", "2024-02-05 23:00"),
    (6, 5, "basic", "paused", "monthly", "2024-02-20"),
    (7, 6, "pro", "trialing", "monthly", "2024-06-20", None, "2024-07-04"),
]
INVOICES = [
    (
        1,
        1,
        1,
        199,
        "ZAR",
        "paid",
        "2024-01-31",
        "2024-03-01",
        "2024-02-02",
        "2024-01-31",
    ),
    (
        2,
        2,
        1,
        4990,
        "ZAR",
        "paid",
        "2024-04-30",
        "2025-04-30",
        "2024-05-02",
        "2024-04-30",
    ),
    (
        3,
        3,
        2,
        499,
        "ZAR",
        "paid",
        "2024-01-10",
        "2024-02-09",
        "2024-01-12",
        "2024-01-10",
    ),
    (
        4,
        3,
        2,
        499,
        "ZAR",
        "paid",
        "2024-02-09",
        "2024-03-10",
        "2024-02-17",
        "2024-02-09",
    ),
    (5, 4, 3, 4990, "ZAR", "unpaid", "2024-01-15", "2025-01-14", None, "2024-01-15"),
    (
        6,
        5,
        4,
        4990,
        "ZAR",
        "paid",
        "2024-02-05",
        "2025-02-04",
        "2024-02-07",
        "2024-02-05",
    ),
    (7, 6, 5, 199, "ZAR", "void", "2024-02-20", "2024-03-21", None, "2024-02-20"),
]
PAYMENTS = [
    (1, 1, 1, 199, "card", "succeeded", "2024-02-02"),
    (2, 2, 1, 4990, "eft", "succeeded", "2024-05-02"),
    (3, 3, 2, 499, "card", "succeeded", "2024-01-12"),
    (4, 4, 2, 499, "paypal", "succeeded", "2024-02-17"),
    (5, 5, 3, 4990, "card", "failed", "2024-01-27"),
    (6, 6, 4, 4990, None, "succeeded", "2024-02-07"),
    (7, 7, 5, 199, "card", "refunded", "2024-02-22"),
]
EVENTS = [
    (7, 1, "churn", "basic", None, "2024-02-29 10:00"),
    (8, 3, "churn", "pro", None, "2024-05-20"),
    (9, 1, "reactivate", None, "pro", "2024-04-30 10:00"),
    (10, 2, "upgrade", "pro", "business", "2024-03-15", '{"proration": 250.0}'),
    (11, 4, "downgrade", "pro", "basic", "2024-03-31", '{"proration": 290.0}'),
]


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("worked"),
        plans=STANDARD_PLANS,
        customers=CUSTOMERS,
        subscriptions=SUBSCRIPTIONS,
        invoices=INVOICES,
        payments=PAYMENTS,
        customer_events=EVENTS,
    )


def test_mrr_includes_only_active_subscriptions(spark, books):
    assert shown(metrics.mrr_summary(spark, books)) == ["1580.67 18968.00 3"]
    assert shown(metrics.run_rate(spark, books)) == ["1580.67 18968.00 52.69"]


def test_subscription_values_registers_active_subscriptions_view(spark, books):
    metrics.subscription_values(spark, books)
    active_df = spark.sql(
        "SELECT id, monthly_value FROM active_subscriptions ORDER BY id"
    )
    assert shown(active_df) == ["2 415.833333", "3 999.000000", "5 165.833333"]


def test_arpu_is_sorted_descending_including_overall_row(spark, books):
    assert shown(metrics.arpu_by_plan(spark, books)) == [
        "Business 1 999.00",
        "Overall 3 526.89",
        "Pro 1 415.83",
        "Basic 1 165.83",
    ]


def test_monthly_churn_omits_months_without_new_subscriptions(spark, books):
    assert shown(metrics.monthly_churn(spark, books)) == [
        "2024-01-01 3 0 0.00",
        "2024-02-01 2 1 50.00",
        "2024-04-01 1 0 0.00",
        "2024-06-01 1 0 0.00",
    ]


def test_top_ltv_reports_total_customer_revenue_on_each_subscription(spark, books):
    columns = "id", "plan", "lifetime_revenue", "total_payments", "months_as_customer"
    assert shown(metrics.top_ltv(spark, books, AS_OF), *columns) == [
        "1 Basic 5189.00 2 1.0",
        "1 Pro 5189.00 2 2.0",
        "4 Basic 4990.00 1 4.9",
        "2 Business 998.00 2 5.8",
        "3 Pro 0.00 0 4.2",
        "5 Basic 0.00 0 4.4",
        "6 Pro 0.00 0 0.4",
    ]


def test_reactivated_customer_joins_later_nrr_cohort(spark, books):
    assert shown(metrics.cohort_nrr(spark, books)) == [
        "2024-01-01 1613.83 999.00 61.9",
        "2024-02-01 364.83 165.83 45.5",
        "2024-04-01 415.83 415.83 100.0",
        "2024-06-01 499.00 0.00 0.0",
    ]


def test_mrr_movement_and_running_total(spark, books):
    assert shown(metrics.mrr_movement(spark, books)) == [
        "2024-01-01 1613.83 0.00 0.00 0.00 1613.83",
        "2024-02-01 364.83 0.00 0.00 199.00 165.83",
        "2024-03-01 0.00 500.00 300.00 0.00 200.00",
        "2024-05-01 0.00 0.00 0.00 415.83 -415.83",
        "2024-06-01 499.00 0.00 0.00 0.00 499.00",
    ]
    running_totals = shown(metrics.running_mrr(spark, books), "running_mrr")
    assert running_totals == ["1613.83", "1779.66", "1979.66", "1563.83", "2062.83"]


def test_cohort_retention_can_increase_after_reactivation(spark, books):
    assert shown(metrics.cohort_retention(spark, books)) == [
        "2024-01-01 3 66.7 100.0 66.7 66.7",
        "2024-02-01 2 100.0 100.0 100.0 100.0",
        "2024-06-01 1 100.0 100.0 100.0 100.0",
    ]


def test_mature_cohort_retention_is_null_for_future_periods(spark, books):
    assert shown(metrics.mature_cohort_retention(spark, books, AS_OF)) == [
        "2024-01-01 3 100.0 66.7 100.0 None None",
        "2024-02-01 2 100.0 100.0 100.0 None None",
        "2024-06-01 1 100.0 None None None None",
    ]


def test_revenue_counts_only_succeeded_payments(spark, books):
    assert shown(metrics.revenue_by_country(spark, books)) == [
        "ZA 1 2 5189.00 2594.50 5189.00",
        "None 1 1 4990.00 4990.00 4990.00",
        "US 1 2 998.00 499.00 998.00",
    ]


def test_kpi_snapshot(spark, books):
    assert shown(metrics.kpi_snapshot(spark, books, AS_OF)) == [
        "1580.67 18968.00 527 0.0 100.0 2338 0 31.9 28 False True"
    ]


def test_prorations_are_signed(spark, books):
    assert sorted(shown(quality.reconcile_prorations(spark, books))) == [
        "10 2 15 250.00 250.00 True False",
        "11 4 29 -290.00 290.00 False False",
    ]


def test_valid_data_passes_all_quality_checks(spark, books):
    assert (
        shown(quality.data_test_suite(spark, books, AS_OF), "passed") == ["True"] * 11
    )
    assert set(shown(quality.audit_stored_tables(spark, books), "violations")) == {"0"}
