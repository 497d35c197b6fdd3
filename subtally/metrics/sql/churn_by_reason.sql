WITH churn AS (
    SELECT *, if(json_valid(metadata), metadata, NULL) AS details
    FROM customer_events WHERE event_type = 'churn'
)
SELECT date_trunc('month', occurred_at)::DATE AS month,
       plans.name AS plan,
       if(json_type(details, '/reason') = 'VARCHAR', details ->> '/reason', 'unknown') AS reason,
       count(*) AS churn_events,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(price_monthly), 0)::DECIMAL(18, 2) AS lost_list_mrr
FROM churn LEFT JOIN plans ON plans.id = old_plan_id
GROUP BY ALL
