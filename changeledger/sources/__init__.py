"""Readers and writers: JSON-lines change files, Parquet tables, streams."""
