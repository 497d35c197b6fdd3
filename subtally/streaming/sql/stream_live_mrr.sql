SELECT name AS plan, status, count(*) AS subscriptions,
       ((sum(if(billing_cycle = 'annual', price_annual, 12 * price_monthly)) * 1000)::HUGEINT
           // 12 * 0.001)::DECIMAL(18, 2) AS monthly_value
FROM $merge_subscription_changes JOIN plans ON plans.id = plan_id
GROUP BY ALL
