"""Column expressions for feed values, using only built-in Spark functions."""
