"""Models of churn, revenue, collections and billing behaviour, plus subscription forecasts."""
