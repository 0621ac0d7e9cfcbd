"""Column expressions. All use built-in Spark functions, and none raises on malformed input."""
