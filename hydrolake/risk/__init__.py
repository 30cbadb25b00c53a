"""The k-means anomaly model: features, training, scoring and monitoring."""
