"""Column expressions for text, numbers and dates, using only built-in Spark functions."""
