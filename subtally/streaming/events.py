"""Streaming jobs over customer lifecycle events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    current_timestamp,
    lit,
    struct,
    when,
)

from subtally.functions.columns import alias_columns
from subtally.functions.dates import month_of
from subtally.functions.money import money_sum
from subtally.metrics.movement import PLAN_CHANGE_TYPES, net_movement
from subtally.metrics.pricing import list_price_change, with_old_and_new_plan
from subtally.operators.writes import increment_totals
from subtally.schema import (
    BIGINT,
    CUSTOMER_EVENTS,
    DATE,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    define_table,
)
from subtally.sources.books import Books, TableChange, Upsert
from subtally.streaming.runner import Pace, read_stream, run_stream

# Events that change a customer's subscription. On timestamp ties, the type listed later wins.
STATE_CHANGE_EVENT_TYPES = ["signup", "upgrade", "downgrade", "churn", "reactivate"]

CUSTOMER_STATE = define_table(
    "customer_state",
    ["customer_id"],
    customer_id=TEXT,
    state=TEXT,
    plan_id=TEXT,
    last_event_type=TEXT,
    last_event_at=TIMESTAMP,
    first_event_at=TIMESTAMP,
    plan_changes=BIGINT,
    churns=BIGINT,
)

LIST_MRR_MOVEMENT = define_table(
    "list_mrr_movement",
    ["month"],
    month=DATE,
    new_mrr=MONEY_TOTAL,
    reactivation_mrr=MONEY_TOTAL,
    expansion_mrr=MONEY_TOTAL,
    contraction_mrr=MONEY_TOTAL,
    churned_mrr=MONEY_TOTAL,
    net_new_mrr=MONEY_TOTAL,
)


def stream_customer_state(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain one row per customer with their latest lifecycle event and running counts."""
    events_df = read_stream(Books.open(spark, source), CUSTOMER_EVENTS, pace)
    return run_stream(
        customer_state(events_df),
        Books.open_target(spark, target),
        CUSTOMER_STATE,
        lambda updates_df, _: [Upsert(CUSTOMER_STATE, updates_df)],
        pace,
    )


def stream_mrr_movement(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain monthly MRR movement at list prices, ignoring duplicate events."""
    source_books = Books.open(spark, source)

    def build_changes(batch_df: DataFrame, books: Books) -> list[TableChange]:
        increments_df = list_mrr_movement(batch_df, Books.open(spark, source).plans)
        totals_df = books.read_or_empty(LIST_MRR_MOVEMENT)
        return [
            Upsert(
                LIST_MRR_MOVEMENT,
                increment_totals(totals_df, increments_df, LIST_MRR_MOVEMENT.key),
            )
        ]

    new_events_df = _deduplicate_events(
        _filter_state_change_events(read_stream(source_books, CUSTOMER_EVENTS, pace))
    )
    books = Books.open_target(spark, target)
    return run_stream(new_events_df, books, LIST_MRR_MOVEMENT, build_changes, pace)


def customer_state(events_df: DataFrame) -> DataFrame:
    """Aggregate a stream or batch of events into one state row per customer."""
    event_type = col("event_type")
    precedence = array_position(lit(STATE_CHANGE_EVENT_TYPES), event_type).alias(
        "precedence"
    )
    last_event = F.max(
        struct("occurred_at", precedence, "id", event_type, "new_plan_id")
    )
    return (
        _filter_state_change_events(events_df)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                state=when(last_event["event_type"] == "churn", "churned").otherwise(
                    "subscribed"
                ),
                plan_id=last_event["new_plan_id"],
                last_event_type=last_event["event_type"],
                last_event_at=last_event["occurred_at"],
                first_event_at=F.min("occurred_at"),
                plan_changes=count_if(event_type.isin(*PLAN_CHANGE_TYPES)),
                churns=count_if(event_type == "churn"),
            )
        )
    )


def list_mrr_movement(events_df: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute monthly list-price MRR movement from events. Events with unknown plans add nothing."""

    def sum_mrr(event_type: str, amount: Column) -> Column:
        return money_sum(amount * col("count"), where=col("event_type") == event_type)

    event_counts_df = events_df.groupBy(
        month_of("occurred_at").alias("month"),
        "event_type",
        "old_plan_id",
        "new_plan_id",
    ).count()
    return (
        with_old_and_new_plan(event_counts_df, plans)
        .groupBy("month")
        .agg(
            *alias_columns(
                new_mrr=sum_mrr("signup", col("new_price_monthly")),
                reactivation_mrr=sum_mrr("reactivate", col("new_price_monthly")),
                expansion_mrr=sum_mrr("upgrade", list_price_change()),
                contraction_mrr=sum_mrr("downgrade", -list_price_change()),
                churned_mrr=sum_mrr("churn", col("old_price_monthly")),
            )
        )
        .withColumn("net_new_mrr", net_movement() + col("reactivation_mrr"))
    )


def _filter_state_change_events(events_df: DataFrame) -> DataFrame:
    return events_df.where(col("event_type").isin(STATE_CHANGE_EVENT_TYPES))


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Emit each distinct event once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate to one task; an aggregation combines them
    map-side. In a stream, ``current_timestamp`` is the batch timestamp and is stable across replays.
    """
    return (
        events_df.withColumn("batch_time", current_timestamp())
        .groupBy(
            "customer_id", "event_type", "old_plan_id", "new_plan_id", "occurred_at"
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
    )
