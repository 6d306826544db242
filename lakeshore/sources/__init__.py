"""Readers: Parquet tables, CSV in three dialects, zip archives, databases, file periods."""
