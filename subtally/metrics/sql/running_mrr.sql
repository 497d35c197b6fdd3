SELECT month,
       greatest(
           sum(new_mrr + expansion_mrr - contraction_mrr - churned_mrr) OVER (ORDER BY month), 0
       )::DECIMAL(18, 2) AS running_mrr
FROM $mrr_movement
