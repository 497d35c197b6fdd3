SELECT row_number() OVER (
           ORDER BY lifetime_revenue DESC, id, start_date, plan, billing_cycle, status,
                    end_date NULLS LAST, total_payments, months_as_customer
       )::INTEGER AS position,
       *
FROM $customer_ltv
QUALIFY position <= 20
