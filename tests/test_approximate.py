"""Check that approximate metrics stay within their documented error bounds."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from subtally.definitions import sql_definitions
from subtally.metrics import queries as metrics
from subtally.metrics.approximate import PERCENTILES
from subtally.plans.summaries import approx_payers_between, approx_trailing_payers
from tests.support import collect_records, run_sql


@pytest.fixture(params=["large_books", "awkward_books", "empty_books"])
def books(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def collected(books):
    return collect_records(run_sql(books, sql_definitions()["collected_payments"]))


def assert_close(estimate: int, payers: list):
    exact = len(set(payers))
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_paying_customers(spark, books, collected):
    groups = defaultdict(list)
    for payment in (payment for payment in collected if payment["is_known"]):
        month = payment["day"].replace(day=1)
        country = payment["country"]
        for key in [
            ("month_country", month, country),
            ("month", month, None),
            ("country", None, country),
            ("all", None, None),
        ]:
            groups[key].append(payment["customer_id"])

    estimates = collect_records(metrics.approx_paying_customers(spark, books))
    assert len(estimates) == len(groups)
    for row in estimates:
        payers = groups[row["level"], row["month"], row["country"]]
        assert row["total_payments"] == len(payers)
        assert_close(row["paying_customers"], payers)


def test_payers_over_trailing_windows_and_custom_date_range(
    spark, books, collected, tmp_path
):
    payers_by_day = defaultdict(list)
    for payment in collected:
        payers_by_day[payment["day"]].append(payment["customer_id"])

    def get_payers(end_date, num_days):
        window_dates = (end_date - timedelta(offset) for offset in range(num_days))
        return [payer for day in window_dates for payer in payers_by_day.get(day, [])]

    estimates = collect_records(approx_trailing_payers(spark, books, str(tmp_path)))
    assert len(estimates) == (
        (max(payers_by_day) - min(payers_by_day)).days + 1 if payers_by_day else 0
    )
    for row in estimates:
        assert row["payments_30d"] == len(get_payers(row["day"], 30))
        assert_close(row["payers_30d"], get_payers(row["day"], 30))
        assert_close(row["payers_365d"], get_payers(row["day"], 365))

    quarter = approx_payers_between(
        spark, tmp_path, date(2025, 1, 1), date(2025, 3, 31)
    ).first()
    assert quarter.payments == len(get_payers(date(2025, 3, 31), 90))
    assert_close(quarter.payers, get_payers(date(2025, 3, 31), 90))


def test_revenue_quantiles(spark, books, collected):
    groups = defaultdict(lambda: defaultdict(int))
    for payment in (payment for payment in collected if payment["is_known"]):
        for key in [("country", payment["country"]), ("all", None)]:
            groups[key][payment["customer_id"]] += payment["amount"]

    estimates = collect_records(metrics.approx_ltv_quantiles(spark, books))
    assert len(estimates) == len(groups) * len(PERCENTILES)
    for row in estimates:
        revenues = sorted(groups[row["scope"], row["country"]].values())
        quantile = row["percentile"] / 100
        num_customers = len(revenues)
        min_rank = max(math.floor((quantile - 0.005) * num_customers), 1)
        max_rank = math.ceil((quantile + 0.005) * num_customers)
        assert row["customers"] == num_customers
        assert row["lifetime_revenue"] in revenues[min_rank - 1 : max_rank]
