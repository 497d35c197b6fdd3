WITH groups AS (
    SELECT status,
           CASE WHEN started_at > $as_of THEN 'not_started'
                WHEN cancelled_at <= $as_of THEN 'ended'
                ELSE 'running' END AS timing,
           count(*) AS subscriptions,
           ((sum(annual_value) * 1000)::HUGEINT // 12 * 0.001)::DECIMAL(18, 2) AS mrr
    FROM $subscription_values
    GROUP BY ALL
)
SELECT status, timing, subscriptions,
       if(status = 'active', mrr, 0) AS mrr_by_status,
       if(timing = 'running', mrr, 0) AS mrr_by_dates,
       (mrr_by_dates - mrr_by_status)::DECIMAL(18, 2) AS difference
FROM groups
