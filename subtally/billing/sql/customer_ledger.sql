WITH entries AS (
    SELECT customer_id, 'invoice' AS entry_type, id AS entry_id, created_at AS posted_at, amount
    FROM invoices WHERE status <> 'void'
    UNION ALL
    SELECT customer_id, 'payment', id, processed_at, -amount
    FROM payments WHERE status = 'succeeded'
)
SELECT customer_id, row_number() OVER statement AS line_no, entry_type, entry_id, posted_at,
       entries.amount::DECIMAL(18, 2) AS amount,
       (sum(entries.amount) OVER statement)::DECIMAL(18, 2) AS balance
FROM entries
WINDOW statement AS (PARTITION BY customer_id ORDER BY posted_at, entry_type = 'payment', entry_id)
