SELECT customer_id,
       sha256('reactivated subscription|' || request_id)[:32]::UUID::VARCHAR AS subscription_id,
       request_id, plan_id, 'active' AS status, billing_cycle, reactivated_at AS started_at
FROM reactivation_requests AS request
WHERE reactivated_at < $as_of
  AND plan_id IN (SELECT id FROM plans)
  AND billing_cycle IN ('monthly', 'annual')
  AND EXISTS (
      FROM subscriptions AS held
      WHERE held.customer_id = request.customer_id AND held.cancelled_at <= reactivated_at
  )
  AND NOT EXISTS (
      FROM subscriptions AS held
      WHERE held.customer_id = request.customer_id AND held.status = 'active'
  )
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY reactivated_at, request_id) = 1
