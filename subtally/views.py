"""Expose the books as SQL views for ad hoc queries."""

from pyspark.sql import DataFrame, SparkSession

from subtally.metrics.pricing import active_subscriptions
from subtally.schema import CUSTOMER_EVENTS, PLANS, SUBSCRIPTIONS
from subtally.sources.books import Books


def register_views(books: Books) -> None:
    """Register every table in one version of the books as a temporary view of the same name.

    Also registers ``active_subscriptions``, the active subscriptions with pricing, and ``events``,
    an alias for ``customer_events`` that matches its name in the source database.
    """
    views = {table.name: books.read(table) for table in books.present_tables()}
    if CUSTOMER_EVENTS.name in views:
        views["events"] = books.events
    if PLANS.name in views and SUBSCRIPTIONS.name in views:
        views["active_subscriptions"] = active_subscriptions(
            books.subscriptions, books.plans
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, source: str, query: str) -> DataFrame:
    """Register every table in the books as a view and run a Spark SQL query."""
    register_views(Books.open(spark, source))
    return spark.sql(query)
