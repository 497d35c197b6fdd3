WITH equalities AS (
    SELECT 'churn_events' AS check_name, count(*) AS a,
           (SELECT count(*) FROM subscriptions WHERE status = 'cancelled') AS b
    FROM customer_events WHERE event_type = 'churn'
    UNION ALL SELECT 'reactivated_active', count(*), 0 FROM $reactivated_without_active
    UNION ALL SELECT 'no_future_cancellations', count(*), 0 FROM $future_cancellations
    UNION ALL SELECT 'payments_have_invoices', count(*), 0
              FROM payments ANTI JOIN invoices ON invoices.id = invoice_id
)
SELECT check_name, a::DECIMAL(18, 2) AS actual, b::DECIMAL(18, 2) AS expected, a = b AS passed
FROM equalities
UNION ALL SELECT * FROM $check_metric_invariants
UNION ALL SELECT * FROM $reconcile_payment_statuses
