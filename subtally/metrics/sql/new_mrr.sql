SELECT month, new_mrr FROM $mrr_movement
WHERE month IN (SELECT month FROM $movement_terms WHERE kind = 'new')
