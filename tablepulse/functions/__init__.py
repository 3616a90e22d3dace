"""Column expressions for business rules, using only built-in Spark functions."""
