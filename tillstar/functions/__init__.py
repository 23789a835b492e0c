"""Column expressions for dates, money and text, using Spark's built-in functions."""
