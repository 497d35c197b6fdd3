WITH asked AS (
    SELECT subscriptions.*, min(request.cancelled_at) AS asked_for
    FROM subscriptions
    LEFT JOIN cancel_requests AS request
           ON subscription_id = id
          AND request.cancelled_at <= $as_of
          AND subscriptions.cancelled_at IS NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (asked_for) REPLACE (
           if(asked_for IS NULL, status, 'cancelled') AS status,
           coalesce(asked_for, cancelled_at) AS cancelled_at
       ),
       asked_for IS NOT NULL AS changed
FROM asked
