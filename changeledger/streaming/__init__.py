"""Incremental ingestion and stateful change application with Structured Streaming."""
