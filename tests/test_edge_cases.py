"""Edge cases that a naive implementation would get wrong. All test data is synthetic."""

from datetime import timedelta

import pytest

from subtally.billing import queries as billing
from subtally.learning import queries as learning
from subtally.metrics import queries as metrics
from subtally.quality import queries as quality
from tests.support import STANDARD_PLANS, at, shown, write_source_tables


@pytest.fixture
def books_with(tmp_path):
    return lambda **tables: write_source_tables(
        tmp_path, **{"plans": STANDARD_PLANS, **tables}
    )


def subscription(
    subscription_id,
    started_at,
    cancelled_at=None,
    *,
    plan="basic",
    cycle="monthly",
    owner="c",
):
    return subscription_id, owner, plan, "active", cycle, started_at, cancelled_at


def invoice(invoice_id, status, period_start, period_end="2025-12-31", *, owner="c"):
    return (
        invoice_id,
        "s",
        owner,
        199,
        "ZAR",
        status,
        period_start,
        period_end,
        None,
        period_start,
    )


def test_arr_has_no_rounding_error_from_monthly_conversion(spark, books_with):
    rows = [subscription(n, "2025-01-01", cycle="annual") for n in range(1251)]
    summary_df = metrics.mrr_summary(spark, books_with(subscriptions=rows))
    assert shown(summary_df, "arr") == ["2489490.00"]


def test_churn_rate_rounds_half_up(spark, books_with):
    rows = [
        subscription(n, "2025-01-01", "2025-01-09" if n < 23 else None)
        for n in range(160)
    ]
    assert shown(metrics.monthly_churn(spark, books_with(subscriptions=rows))) == [
        "2025-01-01 160 23 14.38"
    ]


def test_running_mrr_is_clamped_to_zero_only_in_output(spark, books_with):
    plans = [(price, price, price, 0, 1) for price in (0, 100, 250, 300)]
    events = [
        (1, "c", "upgrade", 0, 100, "2025-01-05"),
        (2, "c", "downgrade", 300, 0, "2025-02-05"),
        (3, "c", "upgrade", 0, 250, "2025-03-05"),
        (4, "c", "upgrade", None, 250, "2025-05-05"),
    ]
    mrr_df = metrics.running_mrr(spark, books_with(plans=plans, customer_events=events))
    assert shown(mrr_df, "running_mrr") == ["100.00", "0.00", "50.00", "50.00"]


def test_mrr_growth_columns_round_negative_ties_differently(spark, books_with):
    plans = [(price, price, price, 0, 1) for price in (0, 5, 200)]
    events = [
        (1, "c", "upgrade", 0, 200, "2025-01-05"),
        (2, "c", "downgrade", 5, 0, "2025-02-05"),
    ]
    growth_df = metrics.mrr_growth(
        spark, books_with(plans=plans, customer_events=events)
    )
    assert shown(growth_df) == ["200.00 200.00 195.00 -2.5 -2"]


@pytest.mark.usefixtures("at_both_sizes")
def test_revenue_cube_handles_null_duplicate_and_unmatched_join_keys(spark, books_with):
    def make_payment(
        invoice_id, customer_id, amount, processed_at="2025-01-31 23:59:59.999999"
    ):
        return "p", invoice_id, customer_id, amount, None, "succeeded", processed_at

    subscription_plans = [
        ("s", "basic"),
        (None, "pro"),
        ("two", "basic"),
        ("two", "pro"),
        ("lost", "gone"),
    ]
    invoice_subscriptions = [
        ("i", "s"),
        (None, None),
        ("j", "two"),
        ("k", "lost"),
        ("l", "gone"),
    ]
    source = books_with(
        customers=[("c", "", "", "ZA"), ("d", "", "", None), (None, "", "", "US")],
        subscriptions=[
            subscription(key, "2025-01-01", plan=plan)
            for key, plan in subscription_plans
        ],
        invoices=[
            (key, subscription_id, "c", 199, "zar")
            for key, subscription_id in invoice_subscriptions
        ],
        payments=[
            make_payment("i", "c", 1),
            make_payment("i", "c", None),
            make_payment("i", "d", 2, "2025-02-01"),
            make_payment(None, "c", 4, None),
            make_payment("j", "c", 8),
            *(make_payment(invoice_id, "c", 100) for invoice_id in ("k", "l", "gone")),
            *(make_payment("i", customer_id, 100) for customer_id in (None, "gone")),
        ],
    )
    assert sorted(
        shown(metrics.revenue_cube(spark, source).where("level IN (0, 7)"))
    ) == [
        "ZAR 0 2025-01-01 ZA Basic 3 1 9.00",
        "ZAR 0 2025-01-01 ZA Pro 1 1 8.00",
        "ZAR 0 2025-02-01 None Basic 1 1 2.00",
        "ZAR 0 None ZA Pro 1 1 4.00",
        "ZAR 7 None None None 6 2 23.00",
    ]


def test_prorated_days_wrap_at_day_30(spark, books_with):
    events = [
        (day, "c", "upgrade", "basic", "pro", f"2025-03-{day}") for day in (29, 30, 31)
    ]
    prorations_df = quality.reconcile_prorations(
        spark, books_with(customer_events=events)
    )
    assert sorted(shown(prorations_df, "event_id", "days", "expected")) == [
        "29 1 10.00",
        "30 30 300.00",
        "31 29 290.00",
    ]


def test_plan_change_is_attributed_to_latest_subscription(spark, books_with):
    source = books_with(
        subscriptions=[
            subscription("old", "2025-01-01", plan="pro"),
            subscription("new", "2025-03-01", "2025-06-01", plan="business"),
        ],
        customer_events=[
            (1, "c", "upgrade", "basic", "pro", "2025-02-01"),
            (2, "c", "upgrade", "pro", "business", "2025-04-01"),
            (3, "c", "upgrade", "pro", "business", "2025-04-01"),
            (4, "c", "downgrade", "business", "pro", "2025-07-01"),
        ],
    )
    history_df = metrics.subscription_plan_history(spark, source).orderBy("valid_from")
    assert shown(history_df, "subscription_id", "plan_id", "valid_to") == [
        "old basic 2025-02-01T00:00",
        "old pro None",
        "new pro 2025-04-01T00:00",
        "new business 2025-06-01T00:00",
    ]


def test_duplicate_charge_window_is_ten_minutes_inclusive(spark, books_with):
    offsets = [
        timedelta(0),
        timedelta(seconds=600),
        timedelta(seconds=1200, microseconds=1),
    ]
    start_time = at("2025-01-01")
    rows = [
        (n, "i", "c", 5, None, "succeeded", start_time + offset)
        for n, offset in enumerate(offsets)
    ]
    duplicates_df = quality.duplicate_charges(spark, books_with(payments=rows))
    assert shown(duplicates_df, "id", "previous_id", "gap_seconds") == ["1 0 600"]


def test_dunning_queue_requires_unpaid_status_and_outstanding_balance(
    spark, books_with
):
    source = books_with(
        invoices=[
            invoice("part paid", "unpaid", "2025-11-20"),
            invoice("paid, not booked", "unpaid", "2025-01-01"),
            invoice("booked, no payment", "paid", "2025-01-01"),
            invoice("just overdue", "unpaid", "2025-12-20", owner="d"),
            invoice("still retried", "unpaid", "2025-12-21", owner="d"),
        ],
        payments=[
            (1, "part paid", "c", 199, None, "failed", "2025-11-21"),
            (2, "part paid", "c", 99, None, "succeeded", "2025-11-25"),
            (3, "part paid", "c", 100, None, "succeeded", "2026-01-02"),
            (4, "paid, not booked", "c", 199, None, "succeeded", "2025-01-02"),
        ],
    )
    assert sorted(shown(billing.dunning_queue(spark, source))) == [
        "c ZAR 1 100.00 30 1 2025-11-25T00:00 final_notice",
        "d ZAR 1 199.00 0 0 None reminder",
    ]


def test_censored_subscription_does_not_reduce_expected_lifetime(spark, books_with):
    rows = [
        subscription("left after 45 days", "2023-01-01", "2023-02-15"),
        subscription("stayed", "2023-01-01"),
        subscription("ten days old", "2025-12-22"),
    ]
    result = learning.expected_lifetime_value(
        spark, books_with(subscriptions=rows)
    ).first()
    assert result.expected_days == (45 + 730) / 2
    assert result.expected_billings == (2 + 25) / 2 * 199


def test_accounts_are_linked_transitively_by_email_and_name(spark, books_with):
    customer_ids = [f"{n * 7 % 20:02d}" for n in range(20)]
    rows = [
        (
            customer_id,
            f"Firm {n // 2}",
            f"{(n + 1) // 2}@mail.example" + " " * (n % 2),
            "ZA",
            "2025-01-01",
        )
        for n, customer_id in enumerate(customer_ids)
    ]
    rows.append(("abroad", "Firm 0", "abroad@mail.example", None, "2025-01-01"))
    linked_df = metrics.linked_accounts(spark, books_with(customers=rows))
    assert sorted(shown(linked_df, "group_id", "group_size")) == ["00 20"] * 20 + [
        "abroad 1"
    ]


def test_stored_table_audit_detects_each_violation_type(spark, books_with):
    source = books_with(
        customers=[
            ("c", None, "same@mail.example", "ZAF", "2025-01-01"),
            ("d", "D", "same@mail.example", None, "2025-01-01"),
        ],
        subscriptions=[("s", "c", "basic", "expired", "monthly", "2025-01-01")],
        payments=[("p", "lost", "c", 5, None, "failed", "2025-01-01")],
        customer_events=[("e", "c", "churn", None, None, "2025-01-01", "not json")],
    )
    assert sorted(
        shown(quality.audit_stored_tables(spark, source).where("violations > 0"))
    ) == [
        "customer_events metadata valid_json 1",
        "customers country max_length 1",
        "customers email unique 2",
        "customers name required 1",
        "payments invoice_id foreign_key 1",
        "subscriptions status allowed_values 1",
    ]


def test_every_data_test_fails_on_invalid_data(spark, books_with):
    source = books_with(
        subscriptions=[
            subscription("unpriced", "2025-01-01", plan="withdrawn"),
            (
                "unlogged",
                "d",
                "basic",
                "cancelled",
                "monthly",
                "2025-01-01",
                "2027-01-01",
            ),
        ],
        payments=[("p", "lost", "c", 5, None, None, "2025-01-01")],
        customer_events=[("e", "d", "reactivate", None, "basic", "2025-01-01")],
    )
    assert shown(quality.data_test_suite(spark, source), "passed") == ["False"] * 11
