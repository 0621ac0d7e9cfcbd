"""Portfolio updates from new exports and the servicing feed, and loan analyses based on that feed."""
