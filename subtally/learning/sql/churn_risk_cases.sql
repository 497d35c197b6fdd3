-- The rows of churn_risk_scores without the learned risk.
SELECT moment::DATE AS scored_on, id AS subscription_id, customer_id,
       if(moment < $as_of, (cancelled_at <= moment + INTERVAL 180 DAYS) IS TRUE, NULL) AS churned
FROM (
    SELECT *, unnest([date_trunc('month', $as_of) - INTERVAL 6 MONTHS, $as_of]) AS moment
    FROM subscriptions
)
WHERE started_at <= moment AND coalesce(cancelled_at > moment, true)
