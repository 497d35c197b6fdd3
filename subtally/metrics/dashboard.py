"""Dashboard metrics derived from the aggregated reports.

The inputs have at most one row per month, so the unpartitioned windows here stay small.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    nullifzero,
    struct,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.functions.money import to_money, divide_round_half_up, percent
from subtally.metrics.churn import monthly_churn
from subtally.metrics.ltv import average_top_ltv, customer_ltv, top_ltv
from subtally.metrics.movement import mrr_movement, net_movement
from subtally.metrics.pricing import preaggregate_subscriptions
from subtally.metrics.recurring import (
    arpu_by_plan,
    cohort_nrr,
    mrr_summary,
    with_overall_arpu,
)
from subtally.operators.joins import combine_single_rows, union_by_name
from subtally.session import stage
from subtally.sources.books import Books

# Dashboard thresholds, in percent.
CHURN_RED_THRESHOLD = 5
CHURN_AMBER_THRESHOLD = 2
NRR_GREEN_THRESHOLD = 100
NRR_AMBER_THRESHOLD = 80
RETENTION_HIGH_THRESHOLD = 80
RETENTION_GOOD_THRESHOLD = 60
RETENTION_FAIR_THRESHOLD = 40

_ONE_DECIMAL_TYPE = "decimal(18,1)"


@dataclass(frozen=True)
class DashboardReports:
    """The six dashboard reports, all computed from the same snapshot of the source tables."""

    books: Books
    as_of: datetime

    @cached_property
    def tally(self) -> DataFrame:
        """Pre-aggregated subscriptions, scanned once for all metrics that need no customer detail."""
        return stage(preaggregate_subscriptions(self.books.subscriptions))

    @property
    def summary(self) -> DataFrame:
        return mrr_summary(self.tally, self.books.plans)

    @property
    def churn(self) -> DataFrame:
        return monthly_churn(self.tally)

    @property
    def top(self) -> DataFrame:
        books = self.books
        tables = books.customers, books.subscriptions, books.plans, books.payments
        return top_ltv(customer_ltv(*tables, self.as_of))

    @property
    def arpu(self) -> DataFrame:
        return arpu_by_plan(self.tally, self.books.plans)

    @property
    def nrr(self) -> DataFrame:
        return cohort_nrr(self.tally, self.books.plans)

    @property
    def movement(self) -> DataFrame:
        books = self.books
        return mrr_movement(books.subscriptions, books.plans, books.events, self.tally)


def running_mrr(movement: DataFrame) -> DataFrame:
    """Compute the running total of the rounded ``mrr_movement`` components, clamped at 0."""
    running_total = F.sum(net_movement()).over(Window.orderBy("month"))
    clamped_total = to_money(greatest(running_total, lit(0))).alias("running_mrr")
    return movement.select("month", clamped_total).orderBy("month")


def mrr_growth(mrr_curve: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row with ``running_mrr`` growth since the previous and the first data point.

    A latest value of 0 falls back to the MRR in ``mrr_summary``. A baseline of 0 gives 0% growth.
    """
    return combine_single_rows(_get_curve_points(mrr_curve), summary).select(
        *alias_columns(**_growth_columns())
    )


def kpi_snapshot(
    summary: DataFrame,
    churn: DataFrame,
    top_customers: DataFrame,
    nrr: DataFrame,
    mrr_curve: DataFrame,
) -> DataFrame:
    """Build one row of KPIs from ``mrr_summary``, ``monthly_churn``, ``top_ltv``, ``cohort_nrr``
    and ``running_mrr``. Churn and net revenue retention are taken from the latest month.
    """
    kpi_inputs = combine_single_rows(
        with_overall_arpu(summary),
        _get_latest_month_value(churn, "churn_rate_pct"),
        average_top_ltv(top_customers),
        _get_latest_month_value(nrr, "nrr_pct"),
        _get_curve_points(mrr_curve),
    )
    churn_pct = coalesce("churn_rate_pct", lit(0)).cast(_ONE_DECIMAL_TYPE)
    nrr_pct = divide_round_half_up(coalesce("nrr_pct", lit(100)))
    growth = _growth_columns()
    return kpi_inputs.select(
        *alias_columns(
            mrr=to_money("mrr"),
            arr=to_money("arr"),
            arpu=divide_round_half_up(to_money("arpu")),
            churn=churn_pct,
            renewal_pct=(100 - churn_pct).cast(_ONE_DECIMAL_TYPE),
            ltv="ltv",
            nrr=nrr_pct,
            mrr_growth_pct=growth["mrr_growth_pct"],
            total_growth_pct=growth["total_growth_pct"],
            churn_warning=churn_pct > CHURN_RED_THRESHOLD,
            nrr_warning=nrr_pct < NRR_GREEN_THRESHOLD,
        )
    )


def health_bands(churn: DataFrame, nrr: DataFrame, retention: DataFrame) -> DataFrame:
    """Assign a health band to each rate in ``monthly_churn``, ``cohort_nrr`` and a retention table."""
    value = col("value")
    churn_band = (
        when(value > CHURN_RED_THRESHOLD, "red")
        .when(value > CHURN_AMBER_THRESHOLD, "amber")
        .otherwise("green")
    )
    nrr_band = (
        when(value >= NRR_GREEN_THRESHOLD, "green")
        .when(value >= NRR_AMBER_THRESHOLD, "amber")
        .otherwise("red")
    )
    retention_band = (
        when(value.isNull(), "pending")
        .when(value >= RETENTION_HIGH_THRESHOLD, "high")
        .when(value >= RETENTION_GOOD_THRESHOLD, "good")
        .when(value >= RETENTION_FAIR_THRESHOLD, "fair")
        .otherwise("low")
    )
    retention_columns = {
        column.replace("pct_", "retention_"): column
        for column in retention.columns
        if column.startswith("pct_")
    }
    return union_by_name(
        [
            _unpivot_with_band(churn, churn_band, churn="churn_rate_pct"),
            _unpivot_with_band(nrr, nrr_band, nrr="nrr_pct"),
            _unpivot_with_band(
                retention.withColumnRenamed("cohort", "month"),
                retention_band,
                **retention_columns
            ),
        ]
    )


def _unpivot_with_band(report: DataFrame, band: Column, **metrics: str) -> DataFrame:
    value_columns = [
        col(column).cast("decimal(18,2)").alias(name)
        for name, column in metrics.items()
    ]
    return report.unpivot("month", value_columns, "metric", "value").select(
        "metric", "month", "value", band.alias("band")
    )


def _get_latest_month_value(report: DataFrame, column: str) -> DataFrame:
    # Use ``max`` rather than ``max_by`` so that the optimizer can eliminate the report's sort.
    return report.agg(F.max(struct("month", column))[column].alias(column))


def _get_curve_points(mrr_curve: DataFrame) -> DataFrame:
    previous_mrr = lag("running_mrr").over(Window.orderBy("month"))
    return mrr_curve.withColumn("previous", previous_mrr).agg(
        *alias_columns(
            first_point=min_by("running_mrr", "month"),
            previous_point=max_by("previous", "month"),
            last_point=max_by("running_mrr", "month"),
        )
    )


def _growth_columns() -> dict[str, Column]:
    """Build the ``mrr_growth`` expressions, which require the curve points and ``mrr`` columns."""
    latest_mrr = to_money(coalesce(nullifzero("last_point"), "mrr"))
    previous_mrr = coalesce(nullifzero("previous_point"), latest_mrr)
    first_mrr = coalesce(nullifzero("first_point"), latest_mrr)
    latest_growth_pct = percent(latest_mrr - previous_mrr, previous_mrr, places=1)
    return {
        "first_mrr": first_mrr,
        "previous_mrr": previous_mrr,
        "latest_mrr": latest_mrr,
        "mrr_growth_pct": coalesce(latest_growth_pct, lit(0)).cast(_ONE_DECIMAL_TYPE),
        "total_growth_pct": coalesce(
            divide_round_half_up((latest_mrr - first_mrr) * 100, first_mrr), lit(0)
        ),
    }
