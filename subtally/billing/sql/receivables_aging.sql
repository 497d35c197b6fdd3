WITH moments AS (
    SELECT *, unnest(generate_series(date_trunc('month', created_at), $as_of, INTERVAL 1 MONTH))
                  AS moment
    FROM invoices WHERE status <> 'void'
), balances AS (
    SELECT moment::DATE AS month, upper(currency) AS currency, customer_id,
           moment::DATE - created_at::DATE AS age,
           amount - (
               SELECT coalesce(sum(payments.amount), 0) FROM payments
               WHERE invoice_id = moments.id AND payments.status = 'succeeded'
                 AND processed_at < moment
           ) AS balance
    FROM moments WHERE created_at < moment
)
SELECT month, currency,
       if(age <= 30, '0-30', if(age <= 60, '31-60', if(age <= 90, '61-90', '91+'))) AS bucket,
       count(*) AS open_invoices, count(DISTINCT customer_id) AS customers,
       sum(balance)::DECIMAL(18, 2) AS outstanding
FROM balances
WHERE balance > 0
GROUP BY ALL
