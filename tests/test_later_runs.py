"""Tests for jobs whose source tables and feeds change between runs, with hand-computed results."""

import pytest
from pyspark.sql.functions import col
from subtally.learning import models
from subtally.learning.queries import expected_lifetime_value
from subtally.operators import skew
from subtally.operators.joins import null_safe_join
from subtally.plans import loads, summaries
from subtally.quality.queries import reconcile_churn_events
from subtally.schema import SUBSCRIPTIONS
from tests.support import (
    STANDARD_PLANS,
    at,
    make_inbound_record,
    settings,
    shown,
    write_source_tables,
)


def subscription(subscription_id, plan="basic", status="active", cancelled_at=None):
    return subscription_id, "c", plan, status, "monthly", "2025-01-01", cancelled_at


def invoice(invoice_id, amount):
    return (
        invoice_id,
        "s",
        "c",
        amount,
        "ZAR",
        "unpaid",
        "2025-01-01",
        "2025-01-31",
        None,
        "2025-01-01",
    )


@pytest.fixture
def books_with(tmp_path_factory):
    defaults = {
        "plans": STANDARD_PLANS,
        "customers": [("c", "Acme", "acme@mail.example", None, "2025-01-01")],
        "subscriptions": [subscription("s")],
        "invoices": [invoice("i", 199)],
    }
    return lambda **tables: write_source_tables(
        tmp_path_factory.mktemp("the books"), **defaults | tables
    )


def test_refresh_handles_new_feeds_new_payments_refunds_and_lower_record_ids(
    spark, books_with, tmp_path
):
    def refresh(statuses, record_id, payment_id, amount):
        fields = {
            "invoice_id": "i",
            "customer_id": "c",
            "processed_at": "2025-03-01T00:00:00Z",
        }
        source = books_with(
            payments=[
                (n, "i", "c", 100, None, s, "2025-01-09")
                for n, s in enumerate(statuses)
            ],
            inbound_records=[
                make_inbound_record(
                    record_id, "payments", id=payment_id, amount=amount, **fields
                )
            ],
        )
        result_df = summaries.refresh_monthly_revenue(spark, source, str(tmp_path))
        return shown(result_df, "month", "revenue")

    assert refresh(["succeeded"], 5, "a", "50") == [
        "2025-01-01 100.00",
        "2025-03-01 50.00",
    ]
    assert refresh(["succeeded", "failed"], 6, "b", "7") == [
        "2025-01-01 100.00",
        "2025-03-01 57.00",
    ]
    assert refresh(["refunded", "failed"], 1, "a", "20") == ["2025-03-01 27.00"]


def test_hot_keys_beyond_max_listed_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    skewed_df = spark.range(0, 400, 1, 4).select((col("id") % 5).alias("id"))
    lookup_df = spark.range(6)
    with settings(spark, {skew.MAX_GROUP_ROWS_SETTING: 10}):
        salted_dfs = skew.salt_join_sides(
            skewed_df, lookup_df, ["id"], skew.find_hot_keys(skewed_df, ["id"])
        )
    joined_df = null_safe_join(*salted_dfs, ["id", skew.SALT_COL], "inner")
    assert shown(joined_df.groupBy("id", skew.SALT_COL).count(), "count") == ["20"] * 20


def test_logistic_regression_logs_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr(models, "MAX_SOLVER_PASSES", 1)
    models.fit_logistic_regression(
        spark.range(20).withColumn("left", col("id") > 9), ["id"], "left"
    )
    assert "did not converge" in caplog.text
