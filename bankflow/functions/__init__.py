"""Column expressions: every repair is a built-in Spark expression applied across a table."""
