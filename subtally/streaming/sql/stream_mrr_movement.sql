WITH priced AS (
    SELECT date_trunc('month', occurred_at)::DATE AS month, event_type,
           dropped.price_monthly AS was, taken.price_monthly AS becomes
    FROM (SELECT DISTINCT * EXCLUDE (id, metadata) FROM customer_events)
    LEFT JOIN plans AS dropped ON dropped.id = old_plan_id
    LEFT JOIN plans AS taken ON taken.id = new_plan_id
    WHERE event_type IN ('signup', 'upgrade', 'downgrade', 'churn', 'reactivate')
), sums AS (
    SELECT month,
           sum(becomes) FILTER (event_type = 'signup') AS new_mrr,
           sum(becomes) FILTER (event_type = 'reactivate') AS reactivation_mrr,
           sum(becomes - was) FILTER (event_type = 'upgrade') AS expansion_mrr,
           sum(was - becomes) FILTER (event_type = 'downgrade') AS contraction_mrr,
           sum(was) FILTER (event_type = 'churn') AS churned_mrr
    FROM priced GROUP BY month
)
SELECT *,
       (new_mrr + reactivation_mrr + expansion_mrr - contraction_mrr - churned_mrr)::DECIMAL(18, 2)
              AS net_new_mrr
FROM (SELECT month, coalesce(COLUMNS('_mrr'), 0)::DECIMAL(18, 2) FROM sums)
