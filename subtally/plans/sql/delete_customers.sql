WITH pointed_to AS (
    SELECT customer_id FROM invoices
    UNION SELECT customer_id FROM payments
    UNION SELECT customer_id FROM customer_events
    UNION SELECT customer_id FROM subscriptions WHERE id IN (SELECT subscription_id FROM invoices)
), decided AS (
    SELECT DISTINCT customer_id,
           CASE
               WHEN customer_id NOT IN (SELECT id FROM customers) THEN 'unknown'
               WHEN customer_id IN (FROM pointed_to) THEN 'blocked'
               ELSE 'deleted'
           END AS outcome
    FROM erasure_requests
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, outcome, count(id) FILTER (outcome = 'deleted') AS subscriptions_deleted
FROM decided LEFT JOIN subscriptions USING (customer_id)
GROUP BY ALL
