WITH received AS (
    SELECT *, sum(amount) OVER (PARTITION BY invoice_id ORDER BY processed_at, id) AS reached
    FROM payments WHERE status = 'succeeded' AND processed_at <= $as_of
), covered AS (
    SELECT * REPLACE ('paid' AS status, if(amount <= 0, created_at, (
        SELECT min(processed_at) FROM received WHERE invoice_id = i.id AND reached >= i.amount
    )) AS paid_at)
    FROM invoices i
    WHERE i.status = 'unpaid'
      AND amount <= (SELECT coalesce(sum(amount), 0) FROM received WHERE invoice_id = i.id)
)
SELECT * FROM covered WHERE paid_at <= $as_of
