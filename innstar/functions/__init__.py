"""Column expressions for dates, timestamps, decimals and strings."""
