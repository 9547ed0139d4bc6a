"""Business rule screening, rule tuning and anomaly injection."""
