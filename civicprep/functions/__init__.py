"""Column expressions for parsing and normalizing raw text values, using only built-in Spark functions."""
