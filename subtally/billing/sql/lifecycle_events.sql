WITH implied AS (
    SELECT id AS subscription_id, 'signup' AS event_type, customer_id,
           NULL AS old_plan_id, plan_id AS new_plan_id, started_at AS occurred_at,
           NULL AS metadata, NULL AS reason, NULL AS cause
    FROM subscriptions
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY started_at, id) = 1
    UNION ALL
    SELECT id, 'churn', subscriptions.customer_id, plan_id, NULL, cancelled_at,
           if(cause IS NULL, to_json({reason: reason}), to_json({reason: reason, cause: cause}))
               ::VARCHAR,
           reason, cause
    FROM subscriptions JOIN $churn_reasons ON subscription_id = id
)
SELECT sha256(concat_ws('|', 'lifecycle event', subscription_id, event_type))[:32]::UUID::VARCHAR
           AS id,
       *
FROM implied
