"""Column expressions for row-level game rules, built from native Spark functions."""
