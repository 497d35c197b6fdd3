WITH left_for_good AS (
    SELECT customer_id, count(*) AS n FROM subscriptions WHERE status = 'cancelled' GROUP BY ALL
), logged AS (
    SELECT customer_id, count(*) AS n FROM customer_events WHERE event_type = 'churn' GROUP BY ALL
)
SELECT customer_id,
       coalesce(left_for_good.n, 0) AS cancelled, coalesce(logged.n, 0) AS churn_events,
       cancelled - churn_events AS difference
FROM left_for_good FULL JOIN logged USING (customer_id)
WHERE difference <> 0
