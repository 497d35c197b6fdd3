WITH active AS ($active_subscriptions)
SELECT id, country,
       date_trunc('month', (SELECT min(started_at) FROM subscriptions WHERE customer_id = c.id))
           ::DATE AS cohort_month,
       (SELECT count(*) FROM subscriptions WHERE customer_id = c.id) AS subscriptions,
       (SELECT count(*) FROM active WHERE customer_id = c.id) AS active_subscriptions,
       (
           SELECT ((coalesce(sum(annual_value), 0) * 1000)::HUGEINT // 12 * 0.001)::DECIMAL(18, 2)
           FROM active WHERE customer_id = c.id
       ) AS mrr,
       (SELECT count(*) FROM invoices WHERE customer_id = c.id AND status = 'unpaid')
           AS unpaid_invoices,
       (
           SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2)
           FROM invoices WHERE customer_id = c.id AND status = 'unpaid'
       ) AS unpaid_amount,
       lifetime_revenue,
       (SELECT count(*) FROM payments WHERE customer_id = c.id AND status = 'failed')
           AS failed_payments,
       (
           SELECT last(event_type ORDER BY occurred_at, customer_events.id)
           FROM customer_events WHERE customer_id = c.id
       ) AS last_event_type,
       (SELECT max(occurred_at) FROM customer_events WHERE customer_id = c.id) AS last_event_at
FROM customers AS c JOIN $ltv_per_customer USING (id)
