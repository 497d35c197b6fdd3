"""Reconstruct each subscription's plan history as validity intervals (SCD Type 2).

The subscriptions table stores only the current plan, and events have a customer id but no
subscription id. A plan change is therefore attributed to the customer's most recently started
subscription, and its old plan gives that subscription's plan up to the change.

Starts and changes are unioned into one timeline per customer, where each start is followed
directly by its changes. This needs a single sort and avoids joining events to subscriptions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from subtally.functions.columns import alias_columns
from subtally.metrics.movement import PLAN_CHANGE_TYPES
from subtally.metrics.pricing import with_plan
from subtally.operators.joins import union_by_name
from subtally.operators.ordered import LastNonNull, Lead, OrderedGroups, Lag


def plan_segments(
    subscriptions: DataFrame, plans: DataFrame, events: DataFrame
) -> DataFrame:
    """Split each subscription at every plan change into ``[valid_from, valid_to)`` segments.

    Adjacent segments may have the same plan, which does not affect amounts computed from them.
    """
    return _select_history_columns(
        _build_segments(subscriptions, plans, events).rows, _segment_end()
    )


def subscription_plan_history(
    subscriptions: DataFrame, plans: DataFrame, events: DataFrame
) -> DataFrame:
    """Return ``plan_segments`` with adjacent segments on the same plan merged."""
    segment_key = struct(col("owner.id"), _segment_plan_id().alias("plan_id"))
    merged_segments = (
        _build_segments(subscriptions, plans, events)
        .scan(held_before=Lag(segment_key))
        .where(~segment_key.eqNullSafe(col("held_before")))
        .scan(successor=Lead(struct("owner.id", "at")))
    )
    next_segment_start = when(
        col("successor.id") == col("owner.id"), col("successor.at")
    )
    return _select_history_columns(
        merged_segments.rows, coalesce(next_segment_start, "owner.cancelled_at")
    )


def _build_segments(
    subscriptions: DataFrame, plans: DataFrame, events: DataFrame
) -> OrderedGroups:
    """Return the timeline rows that start a non-empty segment."""
    subscription_struct = struct("id", "plan_id", "billing_cycle", "cancelled_at")
    starts = subscriptions.select(
        "customer_id",
        "id",
        *alias_columns(
            at="started_at", is_change=lit(False), starting=subscription_struct
        )
    )
    change_events = events.where(col("event_type").isin(*PLAN_CHANGE_TYPES))
    changes = with_plan(change_events, plans, "old_").select(
        "customer_id",
        "id",
        "old_plan_id",
        *alias_columns(at="occurred_at", is_change=lit(True))
    )
    valid_to = _segment_end()
    return (
        OrderedGroups.of(
            union_by_name([starts, changes]), ["customer_id"], ["at", "is_change", "id"]
        )
        .scan(
            owner=LastNonNull("starting"),
            upcoming=Lead(struct("at", "is_change", "old_plan_id")),
        )
        .where(col("owner").isNotNull() & (valid_to.isNull() | (col("at") < valid_to)))
    )


def _ends_in_change() -> Column:
    cancelled_at = col("owner.cancelled_at")
    is_still_active = cancelled_at.isNull() | (col("upcoming.at") < cancelled_at)
    return col("upcoming.is_change") & is_still_active


def _segment_end() -> Column:
    return when(_ends_in_change(), col("upcoming.at")).otherwise(
        col("owner.cancelled_at")
    )


def _segment_plan_id() -> Column:
    old_plan_id = col("upcoming.old_plan_id")
    return when(_ends_in_change(), old_plan_id).otherwise(col("owner.plan_id"))


def _select_history_columns(segments: DataFrame, valid_to: Column) -> DataFrame:
    return segments.select(
        *alias_columns(
            subscription_id="owner.id",
            customer_id="customer_id",
            plan_id=_segment_plan_id(),
            billing_cycle="owner.billing_cycle",
            valid_from="at",
            valid_to=valid_to,
        )
    )
