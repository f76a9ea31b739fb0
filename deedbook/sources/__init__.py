"""Readers and writers for CSV extracts, Parquet tables, job output and archived input."""
