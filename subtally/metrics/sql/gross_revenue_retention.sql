SELECT month, opening_mrr,
       (new_mrr + reactivation_mrr + expansion_mrr)::DECIMAL(18, 2) AS gained_mrr,
       (contraction_mrr + churned_mrr)::DECIMAL(18, 2) AS lost_mrr,
       (((opening_mrr - lost_mrr) * 100)::HUGEINT * 10000
           // nullif((opening_mrr * 100)::HUGEINT, 0) * 0.01)::DECIMAL(18, 1) AS grr_pct,
       ((gained_mrr * 100)::HUGEINT * 1000
           // nullif((lost_mrr * 100)::HUGEINT, 0) * 0.001)::DECIMAL(18, 2) AS quick_ratio
FROM $mrr_bridge
