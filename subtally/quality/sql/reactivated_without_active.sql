SELECT customer_id, count(*) AS reactivations, max(occurred_at) AS last_reactivated_at
FROM customer_events ANTI JOIN (FROM subscriptions WHERE status = 'active') USING (customer_id)
WHERE event_type = 'reactivate'
GROUP BY ALL
