SELECT month,
       (sum(if(kind = 'new', term, 0)) // 12 * 0.001)::DECIMAL(18, 2) AS new_mrr,
       (sum(if(kind = 'upgrade', term, 0)) // 12 * 0.001)::DECIMAL(18, 2) AS expansion_mrr,
       (sum(if(kind = 'downgrade', -term, 0)) // 12 * 0.001)::DECIMAL(18, 2) AS contraction_mrr,
       (sum(if(kind = 'churn', -term, 0)) // 12 * 0.001)::DECIMAL(18, 2) AS churned_mrr,
       (sum(term) // 12 * 0.001)::DECIMAL(18, 2) AS net_new_mrr
FROM $movement_terms
GROUP BY month
