"""Data quality steps for the parsed tables: type casting, validation, imputation and duplicate detection."""
