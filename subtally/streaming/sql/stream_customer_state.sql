WITH ranked AS (
    SELECT *, list_position(['signup', 'upgrade', 'downgrade', 'churn', 'reactivate'], event_type)
                  AS precedence
    FROM customer_events
    WHERE precedence IS NOT NULL
)
SELECT customer_id, if(event_type = 'churn', 'churned', 'subscribed') AS state,
       new_plan_id AS plan_id, event_type AS last_event_type, occurred_at AS last_event_at,
       min(occurred_at) OVER customer AS first_event_at,
       count(*) FILTER (event_type IN ('upgrade', 'downgrade')) OVER customer AS plan_changes,
       count(*) FILTER (event_type = 'churn') OVER customer AS churns
FROM ranked
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (customer ORDER BY occurred_at DESC, precedence DESC, id DESC) = 1
