"""Data quality checks for the exports and each layer. They report issues and never reject data."""
