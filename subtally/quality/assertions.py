"""Data quality assertions on the billing tables.

Each check returns a row of ``check_name``, ``actual``, ``expected`` and ``passed``. Failures are
reported as rows rather than raised, so one never hides the rest. A null metric fails its check.
"""

from collections.abc import Callable
from datetime import datetime
from operator import eq, gt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from subtally.functions.columns import ColumnOrName, as_column, alias_columns
from subtally.functions.dates import instant
from subtally.functions.money import ratio
from subtally.metrics.pricing import is_active, with_annual_value
from subtally.metrics.recurring import mrr_summary, with_overall_arpu
from subtally.metrics.revenue import has_succeeded
from subtally.operators.joins import combine_single_rows, union_by_name
from subtally.quality.reconciliation import reactivated_without_active
from subtally.schema import MONEY_TOTAL

CheckOperand = ColumnOrName | int
Comparison = Callable[[Column, Column], Column]

_STATUS_CHECKS = {
    "payment_statuses": ("stated", eq, "total"),
    "some_succeeded": ("good", gt, 0),
}


def check_metric_invariants(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Check the recurring revenue invariants.

    MRR and ARPU must be positive, ARR must match the summed annual values, every active
    subscription must have a price, and Business ARPU must exceed Basic ARPU.
    """
    annual_value = col("annual_value")

    def plan_arpu(plan: str) -> Column:
        plan_value = when(col("plan") == plan, annual_value)
        return ratio(F.sum(plan_value), count(plan_value) * 12)

    control_totals = with_annual_value(
        subscriptions.where(is_active()), plans, how="left"
    ).agg(
        *alias_columns(
            active=count("*"),
            twelve_months=F.sum(annual_value),
            business_arpu=plan_arpu("Business"),
            basic_arpu=plan_arpu("Basic"),
        )
    )
    return _evaluate_checks(
        combine_single_rows(
            with_overall_arpu(mrr_summary(subscriptions, plans)), control_totals
        ),
        active_priced=("active_subscriptions", eq, "active"),
        mrr_positive=("mrr", gt, 0),
        arr_twelve_mrr=("arr", eq, "twelve_months"),
        arpu_positive=("arpu", gt, 0),
        business_above_basic=("business_arpu", gt, "basic_arpu"),
    )


def reconcile_payment_statuses(payments: DataFrame) -> DataFrame:
    """Check that every payment has a status and that at least one succeeded."""
    return _evaluate_checks(payments.agg(*_status_counts(count("*"))), **_STATUS_CHECKS)


def check_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Run the ``reconcile_payment_statuses`` checks and an orphaned payment check in one scan."""
    payment_rows = payments.select(
        "status", *alias_columns(id="invoice_id", is_payment=lit(True))
    )
    per_invoice = (
        union_by_name([payment_rows, invoices.select("id")])
        .groupBy("id")
        .agg(*_status_counts(count("is_payment")), count("*").alias("rows"))
        .withColumn("strays", when(col("rows") == col("total"), col("total")))
    )
    count_columns = "total", "stated", "good", "strays"
    metrics = per_invoice.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )
    return _evaluate_checks(
        metrics, **_STATUS_CHECKS, payments_have_invoices=("strays", eq, 0)
    )


def _status_counts(total: Column) -> list[Column]:
    return alias_columns(
        total=total, stated=count("status"), good=count_if(has_succeeded())
    )


def check_lifecycle(
    subscriptions: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Check that cancellations are logged and not future-dated, and reactivated customers are active."""
    metrics = combine_single_rows(
        subscriptions.agg(
            *alias_columns(
                cancelled=count_if(col("status") == "cancelled"),
                future=count_if(col("cancelled_at") > instant(as_of)),
            )
        ),
        events.agg(count_if(col("event_type") == "churn").alias("logged")),
        reactivated_without_active(events, subscriptions).agg(
            count("*").alias("lapsed")
        ),
    )
    return _evaluate_checks(
        metrics,
        churn_events=("logged", eq, "cancelled"),
        reactivated_active=("lapsed", eq, 0),
        no_future_cancellations=("future", eq, 0),
    )


def data_test_suite(
    plans: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    events: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Run every assertion in this module and union the results."""
    return union_by_name(
        [
            check_metric_invariants(subscriptions, plans),
            check_lifecycle(subscriptions, events, as_of),
            check_payments(payments, invoices),
        ]
    )


def _evaluate_checks(
    metrics: DataFrame, **checks: tuple[CheckOperand, Comparison, CheckOperand]
) -> DataFrame:
    """Evaluate checks against a single row of metrics and return one row per check."""

    def build_result(
        name: str, actual: CheckOperand, compare: Comparison, expected: CheckOperand
    ) -> Column:
        actual, expected = (
            as_column(operand).cast(MONEY_TOTAL) for operand in (actual, expected)
        )
        passed = coalesce(compare(actual, expected), lit(False))
        return struct(
            *alias_columns(
                check_name=lit(name), actual=actual, expected=expected, passed=passed
            )
        )

    return metrics.select(
        inline(array(*(build_result(n, *check) for n, check in checks.items())))
    )
