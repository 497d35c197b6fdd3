-- Every priced stretch of plan history at every midnight that it covers.
WITH spelled_out AS (
    SELECT history.*, name AS plan,
           if(billing_cycle = 'annual', price_annual, 12 * price_monthly) AS annual_value,
           unnest(generate_series(valid_from::DATE, $as_of::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM $subscription_plan_history AS history JOIN plans ON plans.id = plan_id
)
SELECT day, subscription_id, customer_id, plan, (annual_value * 1000)::HUGEINT AS thousandths
FROM spelled_out
WHERE valid_from <= day::TIMESTAMPTZ AND coalesce(valid_to > day::TIMESTAMPTZ, true)
