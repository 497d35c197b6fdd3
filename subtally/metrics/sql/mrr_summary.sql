SELECT ((sum(annual_value) * 1000)::HUGEINT // 12 * 0.001)::DECIMAL(18, 2) AS mrr,
       sum(annual_value)::DECIMAL(18, 2) AS arr,
       count(*) AS active_subscriptions
FROM $active_subscriptions
