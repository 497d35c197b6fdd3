SELECT subscriptions.* REPLACE (coalesce(new_plan_id, plan_id) AS plan_id)
FROM subscriptions LEFT JOIN $plan_change_run ON subscription_id = id
