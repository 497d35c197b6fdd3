WITH counted AS (
    SELECT month, new_subs,
           (SELECT count(*) FROM subscriptions WHERE date_trunc('month', cancelled_at) = month)
               AS churned
    FROM (
        SELECT date_trunc('month', started_at)::DATE AS month, count(*) AS new_subs
        FROM subscriptions GROUP BY ALL
    )
)
SELECT *, (churned * 100000 // new_subs * 0.001)::DECIMAL(18, 2) AS churn_rate_pct FROM counted
