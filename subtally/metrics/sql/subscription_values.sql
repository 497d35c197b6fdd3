WITH valued AS (
    SELECT subscriptions.*, plans.name AS plan, price_monthly, price_annual,
           if(billing_cycle = 'annual', price_annual, 12 * price_monthly) AS a_year
    FROM subscriptions JOIN plans ON plans.id = plan_id
)
SELECT * EXCLUDE (a_year),
       ((a_year * 1000)::HUGEINT * 10000 // 12 * 0.0000001)::DECIMAL(18, 6) AS monthly_value,
       a_year::DECIMAL(18, 2) AS annual_value,
       date_trunc('month', started_at)::DATE AS start_month,
       date_trunc('month', cancelled_at)::DATE AS cancel_month,
       status = 'active' AS is_active
FROM valued
