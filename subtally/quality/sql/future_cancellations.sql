SELECT id, customer_id, status, started_at, cancelled_at
FROM subscriptions
WHERE cancelled_at > $as_of
