"""Incrementally update stored tables from new files and change feeds, and track their change history."""
