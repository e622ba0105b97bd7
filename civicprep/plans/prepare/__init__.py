"""The main pipeline from raw exports to cleaned tables: repair, index, profile and clean."""
