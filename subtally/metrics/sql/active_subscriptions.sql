SELECT * FROM $subscription_values WHERE is_active
