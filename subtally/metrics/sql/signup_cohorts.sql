SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
FROM (
    SELECT customer_id, date_trunc('month', min(subscriptions.started_at))::DATE AS cohort_month,
           min(subscriptions.started_at) AS started_at
    FROM subscriptions GROUP BY customer_id
)
