"""Column expressions for value-level rules, composed from Spark's built-in functions."""
