WITH renewals AS (
    SELECT *, to_days(if(billing_cycle = 'monthly', 30, 365)) AS period,
           unnest(range(started_at + period, $as_of + INTERVAL 365 DAYS, period)) AS renews_at
    FROM $active_subscriptions
)
SELECT renews_at::DATE AS renewal_date, plan, billing_cycle, count(*) AS renewals,
       sum(if(billing_cycle = 'monthly', price_monthly, price_annual))::DECIMAL(18, 2) AS amount
FROM renewals
WHERE renews_at >= $as_of AND coalesce(renews_at < cancelled_at, true)
GROUP BY ALL
