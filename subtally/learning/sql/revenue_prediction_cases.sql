-- The rows of predict_customer_revenue without the learned prediction.
WITH known AS (
    SELECT DISTINCT moment, customer_id
    FROM (
        SELECT *, unnest([date_trunc('month', $as_of) - INTERVAL 6 MONTHS, $as_of]) AS moment
        FROM subscriptions
    )
    WHERE started_at < moment
), sums AS (
    SELECT moment, customer_id,
           sum(if(processed_at >= moment - INTERVAL 180 DAYS AND processed_at < moment, amount, 0))
               AS behind,
           sum(if(processed_at >= moment AND processed_at < moment + INTERVAL 180 DAYS, amount, 0))
               AS ahead
    FROM known LEFT JOIN (FROM payments WHERE status = 'succeeded') USING (customer_id)
    GROUP BY ALL
)
SELECT moment::DATE AS scored_on, customer_id, behind::DECIMAL(18, 2) AS past_revenue,
       if(moment < $as_of, ahead, NULL)::DECIMAL(18, 2) AS actual_revenue
FROM sums
