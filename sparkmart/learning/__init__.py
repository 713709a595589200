"""Models trained on the logs: churn, purchases, recommendations, clicks and categories."""
