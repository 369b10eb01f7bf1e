"""The churn decision tree: training rows, fitting with MLlib, scoring, metrics and checks."""
