"""K-means customer clustering, used as an independent check on the rule-based value segments."""
