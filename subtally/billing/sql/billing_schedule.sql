WITH periods AS (
    SELECT id, customer_id,
           if(billing_cycle = 'monthly', price_monthly, price_annual) AS amount,
           if(billing_cycle = 'monthly', 30, 365) AS days,
           unnest(range(started_at, coalesce(cancelled_at, $as_of), to_days(days))) AS begins
    FROM $subscription_values
)
SELECT id AS subscription_id,
       row_number() OVER (PARTITION BY id ORDER BY begins)::INTEGER AS period_no,
       customer_id, amount, 'ZAR' AS currency,
       begins::DATE AS period_start, begins::DATE + days AS period_end
FROM periods
