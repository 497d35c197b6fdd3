WITH tiers AS ($plan_tiers)
SELECT request_id, subscription_id, plan_id AS old_plan_id, new_plan_id, changed_at,
       taken.tier - held.tier AS tier_steps,
       CASE sign(tier_steps) WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' END AS direction,
       (
           abs(tier_steps) = 1 AND cancelled_at IS NULL
           AND changed_at BETWEEN started_at + INTERVAL 30 DAYS AND $as_of - INTERVAL 30 DAYS
       ) IS TRUE AS eligible
FROM (SELECT DISTINCT * FROM plan_change_requests)
LEFT JOIN subscriptions ON subscriptions.id = subscription_id
LEFT JOIN tiers AS held ON held.id = plan_id
LEFT JOIN tiers AS taken ON taken.id = new_plan_id
