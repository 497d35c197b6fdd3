SELECT month, expansion_mrr, contraction_mrr FROM $mrr_movement
WHERE month IN (SELECT month FROM $movement_terms WHERE kind IN ('upgrade', 'downgrade'))
