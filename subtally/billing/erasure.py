"""Referential integrity checks for customer erasure requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from subtally.functions.columns import alias_columns
from subtally.operators.joins import flag_matches, union_by_name
from subtally.operators.sieve import apply_bloom_filter


def classify_erasure_requests(
    requests: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Classify each requested customer as 'unknown', 'blocked' or 'deleted'.

    Deleting a customer cascades to their subscriptions. The delete is blocked if an invoice,
    payment or event still references the customer or one of those subscriptions.
    """
    candidate_subscriptions = apply_bloom_filter(subscriptions, requests, "customer_id")
    invoiced_ids = apply_bloom_filter(
        invoices.select(col("subscription_id").alias("id")),
        candidate_subscriptions,
        "id",
    )
    flagged_subscriptions = flag_matches(
        candidate_subscriptions, invoiced_ids.distinct(), "blocks"
    )
    true_lit = lit(True)
    accounts = customers.select(*alias_columns(customer_id="id", exists=true_lit))
    references = union_by_name(
        df.select("customer_id") for df in (invoices, payments, events)
    )
    customer_flags = union_by_name(
        [
            requests.select("customer_id", true_lit.alias("requested")).dropna(),
            flagged_subscriptions.select(
                "customer_id", "blocks", true_lit.alias("is_subscription")
            ),
            apply_bloom_filter(
                union_by_name([accounts, references.withColumn("blocks", true_lit)]),
                requests,
                "customer_id",
            ),
        ]
    )
    outcome = (
        when(count_if("exists") == 0, "unknown")
        .when(count_if("blocks") > 0, "blocked")
        .otherwise("deleted")
    )
    deleted_count = when(outcome == "deleted", count_if("is_subscription")).otherwise(0)
    return (
        customer_flags.groupBy("customer_id")
        .agg(
            *alias_columns(
                outcome=outcome,
                subscriptions_deleted=deleted_count,
                asked=bool_or("requested"),
            )
        )
        .where("asked")
        .drop("asked")
    )
