WITH spelled_out AS (
    SELECT *, unnest(generate_series(date_trunc('month', started_at), $as_of, INTERVAL 1 MONTH))
                  AS moment
    FROM subscriptions
), covered AS (
    SELECT DISTINCT customer_id, moment FROM spelled_out
    WHERE started_at <= moment AND coalesce(cancelled_at > moment, true)
)
SELECT this.moment::DATE AS month,
       count(*) AS opening,
       count(*) FILTER (following_month.moment IS NULL) AS lost,
       (lost * 100000 // opening * 0.001)::DECIMAL(18, 2) AS churn_rate_pct
FROM covered AS this
LEFT JOIN covered AS following_month
       ON following_month.customer_id = this.customer_id
      AND following_month.moment = this.moment + INTERVAL 1 MONTH
WHERE this.moment + INTERVAL 1 MONTH <= $as_of
GROUP BY this.moment
