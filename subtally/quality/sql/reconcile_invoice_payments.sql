WITH compared AS (
    SELECT invoices.id AS invoice_id, invoices.customer_id, invoices.status, invoices.amount,
           coalesce(sum(payments.amount) FILTER (payments.status = 'succeeded'), 0)::DECIMAL(18, 2)
               AS collected,
           bool_or(payments.customer_id <> invoices.customer_id) AS has_other_payer
    FROM invoices LEFT JOIN payments ON payments.invoice_id = invoices.id
    GROUP BY ALL
)
SELECT * EXCLUDE (has_other_payer), (collected - amount)::DECIMAL(18, 2) AS difference,
       CASE
           WHEN status IN ('void', 'unpaid') AND collected <> 0 THEN status || '_collected'
           WHEN status = 'paid' AND amount > 0 AND collected = 0 THEN 'paid_nothing'
           WHEN status = 'paid' AND difference < 0 THEN 'paid_short'
           WHEN status = 'paid' AND difference > 0 THEN 'paid_over'
           WHEN has_other_payer THEN 'wrong_customer'
       END AS finding
FROM compared
WHERE finding IS NOT NULL
