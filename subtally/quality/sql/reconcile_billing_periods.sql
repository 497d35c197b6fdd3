SELECT subscription_id, period_start, period_end, due.amount AS amount_due,
       count(*) FILTER (status <> 'void') AS invoices,
       coalesce(sum(bills.amount) FILTER (status <> 'void'), 0)::DECIMAL(18, 2) AS amount_billed,
       if(count(bills.id) = 0, 'missed', if(invoices = 0, 'voided', 'billed_twice')) AS finding
FROM $billing_schedule AS due
LEFT JOIN invoices AS bills USING (subscription_id, period_start, period_end)
GROUP BY subscription_id, period_start, period_end, due.amount
HAVING count(*) FILTER (status <> 'void') <> 1
