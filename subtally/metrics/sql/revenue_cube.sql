WITH collected AS (
    SELECT upper(currency) AS currency, date_trunc('month', processed_at)::DATE AS month,
           country, plan, payments.customer_id, payments.amount
    FROM payments
    JOIN invoices ON invoices.id = invoice_id
    JOIN $subscription_values AS book ON book.id = subscription_id
    JOIN customers ON customers.id = payments.customer_id
    WHERE payments.status = 'succeeded'
)
SELECT currency, grouping(month, country, plan)::INTEGER AS level, month, country, plan,
       count(*) AS total_payments,
       count(DISTINCT customer_id) AS customers,
       sum(amount)::DECIMAL(18, 2) AS revenue
FROM collected
GROUP BY currency, CUBE (month, country, plan)
