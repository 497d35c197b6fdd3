"""Plan changes: eligibility, proration, and the resulting invoices, updates and events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    date_add,
    dayofmonth,
    dense_rank,
    explode,
    lit,
    map_from_entries,
    struct,
    to_date,
    to_json,
    when,
)

from subtally.billing.schedule import MONTHLY_PERIOD_DAYS
from subtally.functions.columns import alias_columns
from subtally.functions.dates import instant, plus_days
from subtally.functions.ids import derived_id
from subtally.functions.money import ratio
from subtally.metrics.pricing import list_price_change, with_old_and_new_plan
from subtally.operators.joins import skew_safe_join
from subtally.operators.sieve import apply_bloom_filter
from subtally.operators.state_machine import run_state_machine
from subtally.operators.writes import apply_defaults, update_by_key
from subtally.schema import CUSTOMER_EVENTS, INVOICES, MONEY
from subtally.session import stage

# A change must be at least this many days after the subscription start and before the run time.
SETTLING_DAYS = 30

# A proration invoice is recorded as paid this many days after the change.
PRORATION_PAYMENT_DAYS = 2


def add_plan_tier(plans: DataFrame) -> DataFrame:
    """Add ``tier``, the dense rank of the monthly price; equal prices share a tier."""
    return plans.withColumn("tier", dense_rank().over(Window.orderBy("price_monthly")))


def prorated_days(changed_at: str) -> Column:
    """Return the billable days left after the change's day of month, assuming a 30-day month."""
    return MONTHLY_PERIOD_DAYS - dayofmonth(changed_at) % MONTHLY_PERIOD_DAYS


def proration_amount(changed_at: str) -> Column:
    """Return the signed prorated price difference, using monthly prices for every billing cycle."""
    return ratio(list_price_change() * prorated_days(changed_at), MONTHLY_PERIOD_DAYS)


def classify_plan_changes(
    subscriptions: DataFrame, plans: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each request's direction and eligibility, evaluated independently of other requests.

    An eligible request moves an uncancelled subscription one tier from its stored plan, and is
    dated at least ``SETTLING_DAYS`` after the subscription start and before ``as_of``.
    """
    return _add_eligibility(subscriptions, plans, requests, as_of).select(
        "request_id",
        "subscription_id",
        "old_plan_id",
        "new_plan_id",
        "changed_at",
        "tier_steps",
        "direction",
        "eligible",
    )


def get_latest_plan_changes(
    subscriptions: DataFrame, plans: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each subscription's latest eligible request, with its proration and invoice fields.

    Downgrades are also invoiced as a positive amount; only the ``proration`` column keeps the sign.
    The invoice fields are null when the proration is 0.
    """
    request_struct = struct(
        "changed_at",
        "request_id",
        "customer_id",
        "old_plan_id",
        "new_plan_id",
        *alias_columns(
            event_type="direction", proration=proration_amount("changed_at").cast(MONEY)
        ),
    )
    latest = (
        _add_eligibility(subscriptions, plans, requests, as_of)
        .where("eligible")
        .groupBy("subscription_id")
        .agg(F.max(request_struct).alias("latest"))
        .select("subscription_id", "latest.*")
    )
    days = prorated_days("changed_at")
    changed_on = to_date("changed_at")
    invoice_fields = {
        "amount": F.abs("proration"),
        "period_start": changed_on,
        "period_end": date_add(changed_on, days),
        "paid_at": plus_days("changed_at", PRORATION_PAYMENT_DAYS),
    }
    is_billed = col("proration") != 0
    return latest.select(
        "subscription_id",
        "request_id",
        "customer_id",
        "event_type",
        "old_plan_id",
        "new_plan_id",
        "changed_at",
        days.alias("days"),
        "proration",
        *(when(is_billed, expr).alias(name) for name, expr in invoice_fields.items()),
    )


def prorate_plan_changes(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Build a paid invoice for each ``get_latest_plan_changes`` row with a non-zero proration."""
    billed = changes.where(col("amount").isNotNull()).withColumn("status", lit("paid"))
    return apply_defaults(
        billed, INVOICES, as_of, derived_id("proration invoice", "request_id")
    )


def apply_plan_changes(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the subscriptions with ``plan_id`` updated from ``get_latest_plan_changes`` rows."""
    new_plans = changes.select(
        *alias_columns(id="subscription_id", plan_id="new_plan_id")
    )
    return update_by_key(subscriptions, new_plans, "id")


def build_plan_change_events(
    changes: DataFrame, plans: DataFrame, as_of: datetime
) -> DataFrame:
    """Build an event per ``get_latest_plan_changes`` row, with both plans and the signed proration."""
    metadata = struct(
        col("old_plan").alias("from"), col("new_plan").alias("to"), "proration"
    )
    events = with_old_and_new_plan(changes, plans).withColumns(
        {"occurred_at": col("changed_at"), "metadata": to_json(metadata)}
    )
    return apply_defaults(
        events, CUSTOMER_EVENTS, as_of, derived_id("plan change", "request_id")
    )


def is_ready_to_process(as_of: datetime) -> Column:
    """Return whether a request is dated at least ``SETTLING_DAYS`` before ``as_of``."""
    return col("changed_at") <= plus_days(instant(as_of), -SETTLING_DAYS)


def replay_plan_changes(
    subscriptions: DataFrame, plans: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Replay each subscription's requests in order, evaluating each against the plan then in effect.

    A request maps plans one tier from its target to that target and leaves other plans unchanged.
    This makes it a state machine transition, so a backlog of any length can be run in parallel.
    """
    dated_requests = requests.where(col("changed_at").isNotNull())
    transitions = _join_subscriptions(dated_requests, subscriptions, "inner").select(
        "request_id",
        "subscription_id",
        "changed_at",
        *alias_columns(
            initial="old_plan_id",
            target=when(_is_in_change_window(as_of), col("new_plan_id")),
        ),
    )
    transitions = skew_safe_join(
        stage(transitions), _build_adjacent_plan_map(plans), "target", "left"
    ).drop("target")
    transitions = transitions.withColumn("moves", coalesce("moves", create_map()))
    replayed = run_state_machine(
        transitions, "subscription_id", ["changed_at", "request_id"]
    )
    replayed = replayed.withColumnsRenamed(
        {"state_before": "old_plan_id", "state_after": "new_plan_id"}
    )
    is_accepted = col("old_plan_id") != col("new_plan_id")
    return with_old_and_new_plan(replayed, plans).select(
        "request_id",
        "subscription_id",
        "changed_at",
        *alias_columns(
            plan_before="old_plan_id",
            plan_after="new_plan_id",
            accepted=is_accepted,
            proration=when(is_accepted, proration_amount("changed_at").cast(MONEY)),
        ),
    )


def _build_adjacent_plan_map(plans: DataFrame) -> DataFrame:
    """For each ``target`` plan, build a transition map from every plan one tier away to it."""
    tiers = add_plan_tier(plans)
    adjacent_tiers = explode(array(col("tier") - 1, col("tier") + 1))
    targets = tiers.select(*alias_columns(target="id", tier=adjacent_tiers))
    transition_map = map_from_entries(collect_list(struct("id", "target"))).alias(
        "moves"
    )
    return (
        targets.join(tiers.select("id", "tier"), "tier")
        .groupBy("target")
        .agg(transition_map)
    )


def _join_subscriptions(
    requests: DataFrame, subscriptions: DataFrame, how: str
) -> DataFrame:
    request_fields = requests.select(
        "request_id", "subscription_id", "new_plan_id", "changed_at"
    )
    stored = subscriptions.withColumnsRenamed(
        {"id": "subscription_id", "plan_id": "old_plan_id"}
    )
    candidate_subscriptions = apply_bloom_filter(stored, requests, "subscription_id")
    return skew_safe_join(
        request_fields.distinct(), candidate_subscriptions, "subscription_id", how
    )


def _is_in_change_window(as_of: datetime) -> Column:
    has_min_tenure = col("changed_at") >= plus_days("started_at", SETTLING_DAYS)
    return col("cancelled_at").isNull() & has_min_tenure & is_ready_to_process(as_of)


def _add_eligibility(
    subscriptions: DataFrame, plans: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    tier_diff = col("new_tier") - col("old_tier")
    joined = _join_subscriptions(requests, subscriptions, "left")
    with_tiers = with_old_and_new_plan(joined, add_plan_tier(plans))
    return with_tiers.withColumns(
        {
            "tier_steps": tier_diff,
            "direction": when(tier_diff > 0, "upgrade").when(
                tier_diff < 0, "downgrade"
            ),
            "eligible": coalesce(
                (F.abs(tier_diff) == 1) & _is_in_change_window(as_of), lit(False)
            ),
        }
    )
