-- One row for each subscription or event that moves revenue, in thousandths a year.
WITH book AS ($subscription_values)
SELECT start_month AS month, 'new' AS kind, (annual_value * 1000)::HUGEINT AS term
FROM book
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY start_month) = 1
UNION ALL
SELECT cancel_month, 'churn', -(annual_value * 1000)::HUGEINT
FROM book WHERE cancel_month IS NOT NULL
UNION ALL
SELECT date_trunc('month', occurred_at)::DATE, event_type,
       coalesce((taken.price_monthly - dropped.price_monthly) * 12000, 0)::HUGEINT
FROM customer_events
LEFT JOIN plans AS dropped ON dropped.id = old_plan_id
LEFT JOIN plans AS taken ON taken.id = new_plan_id
WHERE event_type IN ('upgrade', 'downgrade')
