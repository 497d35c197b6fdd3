"""Entry points that run each metric report on the tables in a source directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.dates import DEFAULT_AS_OF
from subtally.metrics import (
    accounts,
    approximate,
    churn,
    cohorts,
    dashboard,
    ltv,
    movement,
    plan_history,
    point_in_time,
    pricing,
    recurring,
    revenue,
)
from subtally.sources.books import Books


def subscription_values(spark: SparkSession, source: str) -> DataFrame:
    """Price all subscriptions and register active ones as the ``active_subscriptions`` view."""
    books = Books.open(spark, source)
    priced_subscriptions = pricing.subscription_values(books.subscriptions, books.plans)
    priced_subscriptions.where("is_active").createOrReplaceTempView(
        "active_subscriptions"
    )
    return priced_subscriptions


def active_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Return active subscriptions with their prices."""
    books = Books.open(spark, source)
    return pricing.active_subscriptions(books.subscriptions, books.plans)


def mrr_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return current monthly and annual recurring revenue."""
    books = Books.open(spark, source)
    return recurring.mrr_summary(books.subscriptions, books.plans)


def run_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return current recurring revenue per day, month and year."""
    return recurring.run_rate(mrr_summary(spark, source))


def arpu_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean monthly revenue of an active subscription, per plan and overall."""
    books = Books.open(spark, source)
    return recurring.arpu_by_plan(books.subscriptions, books.plans)


def cohort_nrr(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of each start-month cohort's MRR that is still active."""
    books = Books.open(spark, source)
    return recurring.cohort_nrr(books.subscriptions, books.plans)


def new_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Return new MRR from first-time customers, per month."""
    books = Books.open(spark, source)
    return movement.new_mrr(books.subscriptions, books.plans)


def plan_change_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Return MRR gained from upgrades and lost to downgrades, per month."""
    books = Books.open(spark, source)
    return movement.plan_change_mrr(books.events, books.plans)


def churned_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Return MRR lost to cancellations, per month."""
    books = Books.open(spark, source)
    return movement.churned_mrr(books.subscriptions, books.plans)


def mrr_movement(spark: SparkSession, source: str) -> DataFrame:
    """Return new, expansion, contraction, churned and net MRR, per month."""
    books = Books.open(spark, source)
    return movement.mrr_movement(books.subscriptions, books.plans, books.events)


def monthly_churn(spark: SparkSession, source: str) -> DataFrame:
    """Return each month's cancellations relative to its new subscriptions."""
    return churn.monthly_churn(Books.open(spark, source).subscriptions)


def churn_by_reason(spark: SparkSession, source: str) -> DataFrame:
    """Return churn from the event log by month, plan and stated reason."""
    books = Books.open(spark, source)
    return churn.churn_by_reason(books.events, books.plans)


def plan_transition_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return how often customers move from each plan to each other plan, or churn."""
    books = Books.open(spark, source)
    return churn.plan_transition_matrix(books.events, books.plans)


def survival_curve(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return subscription survival probability by tenure, per plan and billing cycle."""
    books = Books.open(spark, source)
    return churn.survival_curve(books.subscriptions, books.plans, as_of)


def trial_conversion(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the conversion rate of completed trials, per month and plan."""
    books = Books.open(spark, source)
    return churn.trial_conversion(
        books.subscriptions, books.plans, books.invoices, books.payments, as_of
    )


def ltv_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return lifetime revenue, one row per customer."""
    books = Books.open(spark, source)
    return ltv.ltv_per_customer(books.customers, books.payments)


def customer_ltv(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every subscription with its tenure and its customer's lifetime revenue."""
    books = Books.open(spark, source)
    return ltv.customer_ltv(
        books.customers, books.subscriptions, books.plans, books.payments, as_of
    )


def top_ltv(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF, n: int = 20
) -> DataFrame:
    """Return the top ``n`` subscriptions by customer lifetime revenue."""
    return ltv.top_ltv(customer_ltv(spark, source, as_of), n)


def average_top_ltv(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dashboard's LTV metric: the mean over the top 20 subscriptions."""
    return ltv.average_top_ltv(top_ltv(spark, source, as_of))


def revenue_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return collected revenue per country."""
    books = Books.open(spark, source)
    return revenue.revenue_by_country(books.customers, books.payments)


def top_customers_by_country(
    spark: SparkSession, source: str, n: int = 20
) -> DataFrame:
    """Return the top ``n`` customers by revenue in each country."""
    books = Books.open(spark, source)
    return revenue.top_customers_by_country(books.customers, books.payments, n)


def revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Return customers ranked by revenue, with their cumulative share of the total."""
    return revenue.revenue_concentration(Books.open(spark, source).payments)


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return collected revenue per currency for every combination of month, country and plan."""
    books = Books.open(spark, source)
    return revenue.revenue_cube(
        books.payments,
        books.invoices,
        books.subscriptions,
        books.plans,
        books.customers,
    )


def signup_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's signup cohort and the cohort's size."""
    return cohorts.signup_cohorts(Books.open(spark, source).subscriptions)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of each cohort that is subscribed after 1, 3, 6 and 12 months."""
    return cohorts.cohort_retention(Books.open(spark, source).subscriptions)


def mature_cohort_retention(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the retention heatmap, with nulls for ages a cohort has not yet reached."""
    return cohorts.mature_cohort_retention(
        Books.open(spark, source).subscriptions, as_of
    )


def cohort_retention_matrix(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return retention per cohort and country at every age reached by ``as_of``."""
    books = Books.open(spark, source)
    return cohorts.cohort_retention_matrix(books.subscriptions, books.customers, as_of)


def cohort_ltv_curve(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return average cumulative revenue per customer, by cohort and age."""
    books = Books.open(spark, source)
    return cohorts.cohort_ltv_curve(books.subscriptions, books.payments, as_of)


def subscription_plan_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each subscription's plan history, reconstructed from the event log."""
    books = Books.open(spark, source)
    return plan_history.subscription_plan_history(
        books.subscriptions, books.plans, books.events
    )


def daily_mrr(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily subscription count, customer count and MRR per plan."""
    books = Books.open(spark, source)
    return point_in_time.daily_mrr(
        books.subscriptions, books.plans, books.events, as_of
    )


def mrr_bridge(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the movements that reconcile each month's opening MRR to its closing MRR."""
    books = Books.open(spark, source)
    return point_in_time.mrr_bridge(
        books.subscriptions, books.plans, books.events, as_of
    )


def gross_revenue_retention(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly gross revenue retention and the quick ratio (MRR gained over MRR lost)."""
    return point_in_time.gross_revenue_retention(mrr_bridge(spark, source, as_of))


def period_nrr(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return net revenue retention from one month start to the next."""
    books = Books.open(spark, source)
    return point_in_time.period_nrr(
        books.subscriptions, books.plans, books.events, as_of
    )


def opening_base_churn(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return churned customers per month as a share of the opening customer base."""
    return point_in_time.opening_base_churn(
        Books.open(spark, source).subscriptions, as_of
    )


def customer_overview(spark: SparkSession, source: str) -> DataFrame:
    """Summarize subscriptions, outstanding balance, payments and latest event per customer."""
    books = Books.open(spark, source)
    return accounts.customer_overview(
        books.customers,
        books.subscriptions,
        books.plans,
        books.invoices,
        books.payments,
        books.events,
    )


def customer_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's continuous subscription periods."""
    return accounts.customer_spells(Books.open(spark, source).subscriptions)


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts by company so that repeat registrations do not count as new customers."""
    books = Books.open(spark, source)
    return accounts.linked_accounts(books.customers, books.payments)


def running_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Return the dashboard's cumulative MRR series."""
    return dashboard.running_mrr(mrr_movement(spark, source))


def mrr_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return the growth of cumulative MRR in the latest period and overall."""
    reports = dashboard.DashboardReports(Books.open(spark, source), DEFAULT_AS_OF)
    return dashboard.mrr_growth(
        dashboard.running_mrr(reports.movement), reports.summary
    )


def kpi_snapshot(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dashboard's KPIs as a single row."""
    reports = dashboard.DashboardReports(Books.open(spark, source), as_of)
    mrr_series = dashboard.running_mrr(reports.movement)
    return dashboard.kpi_snapshot(
        reports.summary, reports.churn, reports.top, reports.nrr, mrr_series
    )


def health_bands(
    spark: SparkSession, source: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify monthly churn, revenue retention and cohort retention into health bands."""
    books = Books.open(spark, source)
    reports = dashboard.DashboardReports(books, as_of)
    retention = cohorts.mature_cohort_retention(books.subscriptions, as_of)
    return dashboard.health_bands(reports.churn, reports.nrr, retention)


def approx_paying_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate distinct count of payers per month and country, with totals."""
    books = Books.open(spark, source)
    return approximate.approx_paying_customers(books.payments, books.customers)


def approx_ltv_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate percentiles of lifetime revenue, per country and overall."""
    books = Books.open(spark, source)
    return approximate.approx_ltv_quantiles(books.customers, books.payments)
