"""Column profiles of the parsed tables, used to define cleaning rules and code tables."""
