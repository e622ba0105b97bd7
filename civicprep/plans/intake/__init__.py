"""Lossless ingestion of raw deliveries: validation, loading, repair and line-level auditing."""
