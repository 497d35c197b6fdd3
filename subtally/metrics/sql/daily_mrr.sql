SELECT day, plan, count(*) AS subscriptions, count(DISTINCT customer_id) AS customers,
       (sum(thousandths) // 12 * 0.001)::DECIMAL(18, 2) AS mrr
FROM $daily_holdings
GROUP BY ALL
