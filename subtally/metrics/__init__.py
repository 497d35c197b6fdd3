"""Revenue, churn and retention reports. Each is a function from DataFrames to a DataFrame."""
