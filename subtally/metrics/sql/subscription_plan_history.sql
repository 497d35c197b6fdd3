WITH newest AS (
    FROM subscriptions QUALIFY id = max(id) OVER (PARTITION BY customer_id, started_at)
), changes AS (
    SELECT newest.id AS subscription_id, logged.id, occurred_at, old_plan_id
    FROM customer_events AS logged
    ASOF JOIN newest ON newest.customer_id = logged.customer_id AND occurred_at >= started_at
    WHERE event_type IN ('upgrade', 'downgrade')
      AND old_plan_id IN (SELECT id FROM plans)
      AND coalesce(occurred_at < cancelled_at, true)
), moments AS (
    SELECT id AS subscription_id, started_at AS moment
    FROM subscriptions WHERE coalesce(started_at < cancelled_at, true)
    UNION
    SELECT subscription_id, occurred_at FROM changes
), in_force AS (
    SELECT subscription_id, customer_id, billing_cycle, cancelled_at, moment,
           coalesce(
               (
                   SELECT first(old_plan_id ORDER BY occurred_at, changes.id) FROM changes
                   WHERE changes.subscription_id = moments.subscription_id AND occurred_at > moment
               ),
               plan_id
           ) AS held
    FROM moments JOIN subscriptions ON id = subscription_id
), switches AS (
    FROM in_force
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY subscription_id ORDER BY moment)
)
SELECT subscription_id, customer_id, held AS plan_id, billing_cycle, moment AS valid_from,
       coalesce(lead(moment) OVER (PARTITION BY subscription_id ORDER BY moment), cancelled_at)
           AS valid_to
FROM switches
